SELECT session_id, user_id, event_type, item_id, "timestamp", platform, device, area,
    CAST(order_value AS DECIMAL(8, 2)) AS order_value, received_at
FROM order_events
WHERE session_id IS NOT NULL AND length(session_id) <= 32 AND coalesce(length(user_id) <= 16, true)
    AND coalesce(length(event_type) <= 32, true) AND coalesce(length(platform) <= 32, true)
    AND coalesce(length(device) <= 16, true) AND coalesce(length(area) <= 32, true)
    AND coalesce(abs(order_value) < 1000000, true)
