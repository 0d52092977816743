SELECT session_id, user_id, event_type, item_id, "timestamp", platform, device, area, order_value,
    CAST(1 AS BIGINT) AS rn FROM unique_rows
