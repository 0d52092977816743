SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'order_events' AS table_name, 'not_null' AS rule, 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS violations FROM order_events
    UNION ALL SELECT 'order_events', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM order_events
    UNION ALL SELECT 'order_events', 'not_null', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM order_events
    UNION ALL SELECT 'order_events', 'not_null', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM order_events
    UNION ALL SELECT 'order_events', 'not_null', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'session_id', count(*) FILTER (WHERE length(session_id) > 32) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'user_id', count(*) FILTER (WHERE length(user_id) > 16) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'event_type', count(*) FILTER (WHERE length(event_type) > 32) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'platform', count(*) FILTER (WHERE length(platform) > 32) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'device', count(*) FILTER (WHERE length(device) > 16) FROM order_events
    UNION ALL SELECT 'order_events', 'max_length', 'area', count(*) FILTER (WHERE length(area) > 32) FROM order_events
    UNION ALL SELECT 'order_events', 'numeric_range', 'order_value', count(*) FILTER (WHERE abs(order_value) >= 1000000) FROM order_events
    UNION ALL SELECT 'menu_items', 'primary_key', 'item_id', count(item_id) - count(DISTINCT item_id) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'is_popular', count(*) FILTER (WHERE is_popular IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'not_null', 'menu_type', count(*) FILTER (WHERE menu_type IS NULL) FROM menu_items
    UNION ALL SELECT 'menu_items', 'max_length', 'category', count(*) FILTER (WHERE length(category) > 64) FROM menu_items
    UNION ALL SELECT 'menu_items', 'max_length', 'name', count(*) FILTER (WHERE length(name) > 160) FROM menu_items
    UNION ALL SELECT 'menu_items', 'max_length', 'menu_type', count(*) FILTER (WHERE length(menu_type) > 16) FROM menu_items
    UNION ALL SELECT 'menu_items', 'numeric_range', 'price', count(*) FILTER (WHERE abs(price) >= 10000) FROM menu_items
    UNION ALL SELECT 'daily_weather', 'primary_key', 'date', count(date) - count(DISTINCT date) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'not_null', 'city', count(*) FILTER (WHERE city IS NULL) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'not_null', 'temperature_c', count(*) FILTER (WHERE temperature_c IS NULL) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'not_null', 'condition', count(*) FILTER (WHERE condition IS NULL) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 64) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'max_length', 'condition', count(*) FILTER (WHERE length(condition) > 32) FROM daily_weather
    UNION ALL SELECT 'daily_weather', 'numeric_range', 'temperature_c', count(*) FILTER (WHERE abs(temperature_c) >= 1000) FROM daily_weather
    UNION ALL SELECT 'platform_fees', 'primary_key', 'platform', count(platform) - count(DISTINCT platform) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'not_null', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'not_null', 'commission_rate', count(*) FILTER (WHERE commission_rate IS NULL) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'not_null', 'avg_delivery_fee', count(*) FILTER (WHERE avg_delivery_fee IS NULL) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'max_length', 'platform', count(*) FILTER (WHERE length(platform) > 32) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'numeric_range', 'commission_rate', count(*) FILTER (WHERE abs(commission_rate) >= 10) FROM platform_fees
    UNION ALL SELECT 'platform_fees', 'numeric_range', 'avg_delivery_fee', count(*) FILTER (WHERE abs(avg_delivery_fee) >= 10000) FROM platform_fees
)
