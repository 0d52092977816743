SELECT is_returning, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start, session_id) > 1 AS is_returning
    FROM facts WHERE session_start IS NOT NULL) GROUP BY ALL
