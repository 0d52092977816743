SELECT month, step, sessions_reached,
    CAST(sessions_reached AS DOUBLE) / nullif(max(sessions_reached) FILTER (WHERE step = 1) OVER (PARTITION BY month), 0) AS reach_rate
FROM (
    SELECT CAST(date_trunc('month', f.session_start) AS DATE) AS month, s.step,
        CAST(count(*) FILTER (WHERE f.max_step >= s.step) AS BIGINT) AS sessions_reached
    FROM facts f, (SELECT CAST(range AS INTEGER) AS step FROM range(1, 6)) s GROUP BY ALL
)
