SELECT CAST(date_trunc('hour', parsed_ts) AS TIMESTAMP) AS hour_start, event_type,
    count(*) AS events, count(DISTINCT session_id) AS sessions
FROM standardized WHERE parsed_ts IS NOT NULL GROUP BY ALL
