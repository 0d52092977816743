SELECT platform, count(*) AS orders, CAST(sum(order_value) AS DECIMAL(20, 2)) AS total_value,
    CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
    min(order_value) AS min_order_value, max(order_value) AS max_order_value
FROM valued_facts WHERE completed AND order_value IS NOT NULL GROUP BY platform
