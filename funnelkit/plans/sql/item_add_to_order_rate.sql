SELECT m.item_id, m.name, m.category,
    CAST(count(a.session_id) AS BIGINT) AS sessions_added,
    CAST(count(a.session_id) FILTER (WHERE a.completed) AS BIGINT) AS sessions_completed,
    CAST(count(a.session_id) FILTER (WHERE a.completed) AS DOUBLE) / nullif(count(a.session_id), 0) AS order_rate
FROM menu_items m LEFT JOIN (
    SELECT DISTINCT c.session_id, c.item_id, f.completed FROM cleaned c JOIN facts f USING (session_id)
    WHERE c.funnel_step_num = 2
) a ON a.item_id = m.item_id
GROUP BY m.item_id, m.name, m.category
