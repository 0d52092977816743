SELECT day, platform, sessions, orders,
    CAST(sessions AS DOUBLE) / sum(sessions) OVER (PARTITION BY day) AS session_share,
    CAST(orders AS DOUBLE) / nullif(sum(orders) OVER (PARTITION BY day), 0) AS order_share
FROM (SELECT CAST(session_start AS DATE) AS day, platform, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS orders
    FROM facts WHERE session_start IS NOT NULL GROUP BY ALL)
