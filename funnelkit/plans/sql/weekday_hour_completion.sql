SELECT *, CAST(sessions AS DOUBLE) / sum(sessions) OVER () AS share FROM (SELECT CAST(isodow(session_start) AS INTEGER) AS day_of_week, CAST(hour(session_start) AS INTEGER) AS hour, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM (SELECT * FROM facts WHERE session_start IS NOT NULL) GROUP BY ALL)
