SELECT f.session_id, f.user_id, f.platform, f.max_step AS last_step,
    coalesce(list_sort(list(c.item_id) FILTER (WHERE c.funnel_step_num = 2 AND c.item_id IS NOT NULL)), []) AS items,
    CAST(sum(m.price) FILTER (WHERE c.funnel_step_num = 2) AS DECIMAL(16, 2)) AS cart_value,
    max(c.timestamp_funnel_aligned) AS last_seen
FROM facts f JOIN cleaned c USING (session_id) LEFT JOIN menu_items m ON c.item_id = m.item_id
WHERE f.max_step IN (3, 4)
GROUP BY f.session_id, f.user_id, f.platform, f.max_step
