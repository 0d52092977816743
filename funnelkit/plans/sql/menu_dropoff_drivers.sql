-- Carts with each menu value against the carts without it.
, carts AS (
    SELECT DISTINCT c.session_id, q.max_step, m.item_id, m.category, m.menu_type
    FROM cleaned c JOIN menu_items m ON c.item_id = m.item_id JOIN session_steps q ON q.session_id = c.session_id
    WHERE c.funnel_step_num = 2),
held AS (
    SELECT session_id, max_step, 'item' AS factor, CAST(item_id AS VARCHAR) AS value FROM carts
    UNION SELECT session_id, max_step, 'category', category FROM carts
    UNION SELECT session_id, max_step, 'menu_type', menu_type FROM carts),
counts AS (
    SELECT factor, value, k AS from_step,
        count(*) FILTER (WHERE max_step >= k) AS sessions_with, count(*) FILTER (WHERE max_step = k) AS dropped_with,
        (SELECT count(DISTINCT session_id) FROM carts WHERE max_step >= k) - sessions_with AS sessions_without,
        (SELECT count(DISTINCT session_id) FROM carts WHERE max_step = k) - dropped_with AS dropped_without
    FROM held, (SELECT CAST(range AS INTEGER) AS k FROM range(2, 5)) WHERE value IS NOT NULL GROUP BY factor, value, k),
effects AS (
    SELECT *, dropped_with / nullif(sessions_with, 0) - dropped_without / nullif(sessions_without, 0) AS effect,
        (dropped_with + dropped_without) / nullif(sessions_with + sessions_without, 0) AS p FROM counts)
SELECT * EXCLUDE (p),
    effect / nullif(sqrt(p * (1 - p) * (1 / nullif(sessions_with, 0) + 1 / nullif(sessions_without, 0))), 0) AS z
FROM effects
