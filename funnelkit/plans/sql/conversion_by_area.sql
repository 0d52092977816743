SELECT area, s.from_step, s.from_step + 1 AS to_step,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step) AS BIGINT) AS sessions_from,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step + 1) AS BIGINT) AS sessions_to,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step + 1) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE f.max_step >= s.from_step), 0) AS conversion_rate
FROM facts f, (SELECT CAST(range AS INTEGER) AS from_step FROM range(1, 5)) s
GROUP BY area, s.from_step
