SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together,
    CAST(count(*) AS DOUBLE) / any_value(n.n) AS support,
    CAST(count(*) AS DOUBLE) / any_value(sa.n_item) AS confidence_a_b,
    CAST(count(*) AS DOUBLE) / any_value(sb.n_item) AS confidence_b_a,
    CAST(count(*) * any_value(n.n) AS DOUBLE) / (any_value(sa.n_item) * any_value(sb.n_item)) AS lift
FROM baskets a
JOIN baskets b ON a.session_id = b.session_id AND a.item_id < b.item_id
JOIN (SELECT item_id, count(*) AS n_item FROM baskets GROUP BY item_id) sa ON sa.item_id = a.item_id
JOIN (SELECT item_id, count(*) AS n_item FROM baskets GROUP BY item_id) sb ON sb.item_id = b.item_id
CROSS JOIN (SELECT count(DISTINCT session_id) AS n FROM baskets) n
GROUP BY a.item_id, b.item_id
