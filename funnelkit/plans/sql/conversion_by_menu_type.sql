SELECT menu_type, s.from_step, s.from_step + 1 AS to_step,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step) AS BIGINT) AS sessions_from,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step + 1) AS BIGINT) AS sessions_to,
    CAST(count(*) FILTER (WHERE f.max_step >= s.from_step + 1) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE f.max_step >= s.from_step), 0) AS conversion_rate
FROM (SELECT DISTINCT c.session_id, m.menu_type, q.max_step FROM cleaned c
    JOIN menu_items m ON c.item_id = m.item_id JOIN session_steps q ON q.session_id = c.session_id
    WHERE c.funnel_step_num = 2) f, (SELECT CAST(range AS INTEGER) AS from_step FROM range(2, 5)) s
GROUP BY menu_type, s.from_step
