SELECT user_id, count(*) AS sessions, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate,
    min(session_start) AS first_start, max(session_start) AS last_start,
    CAST(sum(order_value) FILTER (WHERE completed) AS DECIMAL(20, 2)) AS total_value
FROM valued_facts GROUP BY user_id
