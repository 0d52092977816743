SELECT has_popular_item, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM (SELECT f.session_id, f.completed,
        bool_or(m.is_popular) FILTER (WHERE c.funnel_step_num = 2 AND m.item_id IS NOT NULL) AS has_popular_item
    FROM facts f JOIN cleaned c USING (session_id) LEFT JOIN menu_items m ON c.item_id = m.item_id
    WHERE f.max_step >= 2 GROUP BY f.session_id, f.completed) GROUP BY ALL
