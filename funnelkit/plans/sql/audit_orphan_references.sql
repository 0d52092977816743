SELECT 'item_id' AS reference, CAST(item_id AS VARCHAR) AS value, count(*) AS rows
FROM standardized WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu_items WHERE item_id IS NOT NULL)
GROUP BY item_id
UNION ALL
SELECT 'platform', platform, count(*) FROM standardized
WHERE platform IS NOT NULL AND platform NOT IN (SELECT platform FROM platform_fees WHERE platform IS NOT NULL)
GROUP BY platform
UNION ALL
SELECT 'weather_date', CAST(CAST(substr(timestamp_std, 1, 10) AS DATE) AS VARCHAR), count(*) FROM standardized
WHERE timestamp_std IS NOT NULL AND CAST(substr(timestamp_std, 1, 10) AS DATE) NOT IN (SELECT date FROM daily_weather WHERE date IS NOT NULL)
GROUP BY 2
