SELECT session_id, user_id, event_type, item_id, platform, device, area, order_value, timestamp_std,
    count(*) AS raw_variants
FROM standardized WHERE timestamp_std IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
