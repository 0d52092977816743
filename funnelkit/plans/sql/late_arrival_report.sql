SELECT band, count(*) AS rows, count(DISTINCT session_id) AS sessions,
    CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (
    SELECT e.session_id, p.parsed_ts,
        CASE WHEN p.parsed_ts IS NULL THEN NULL ELSE date_diff('microsecond', p.parsed_ts, e.received_at) END AS delay_us,
        CASE WHEN p.parsed_ts IS NULL THEN 'unparsed'
             WHEN date_diff('microsecond', p.parsed_ts, e.received_at) < 0 THEN 'negative'
             WHEN date_diff('microsecond', p.parsed_ts, e.received_at) < 60000000 THEN 'under_1m'
             WHEN date_diff('microsecond', p.parsed_ts, e.received_at) < 3600000000 THEN 'under_1h'
             WHEN date_diff('microsecond', p.parsed_ts, e.received_at) < 86400000000 THEN 'under_1d'
             ELSE 'over_1d' END AS band
    FROM order_events e
    LEFT JOIN (SELECT DISTINCT "timestamp", event_type, parsed_ts FROM standardized) p
        ON e."timestamp" = p."timestamp" AND e.event_type = p.event_type
)
GROUP BY band
