SELECT CAST(isodow(session_start) AS INTEGER) AS day_of_week, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM facts GROUP BY ALL
