SELECT attempts, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM (SELECT session_id, CAST(count(*) FILTER (WHERE funnel_step_num = 4) AS BIGINT) AS attempts,
        max(funnel_step_num) = 5 AS completed
    FROM cleaned GROUP BY session_id HAVING max(funnel_step_num) >= 4) GROUP BY ALL
