SELECT session_id, user_id, event_type, item_id, "timestamp", platform, device, area, order_value,
    rn, parsed_ts, timestamp_std FROM standardized
