SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'raw_rows' AS metric, (SELECT count(*) FROM order_events) AS value
    UNION ALL SELECT 'unique_rows', (SELECT count(*) FROM unique_rows)
    UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM order_events) - (SELECT count(*) FROM unique_rows)
    UNION ALL SELECT 'nonstandard_timestamps', (SELECT count(*) FROM classified WHERE fmt <> 'canonical')
    UNION ALL SELECT 'unparsed_timestamps', (SELECT count(*) FROM standardized WHERE timestamp_std IS NULL)
    UNION ALL SELECT 'sessions', (SELECT count(DISTINCT session_id) FROM unique_rows)
    UNION ALL SELECT 'out_of_order_sessions', (SELECT count(DISTINCT session_id) FROM ordered
        WHERE funnel_step <> 999 AND timestamp_std IS NOT NULL AND timestamp_funnel_aligned > timestamp_std)
    UNION ALL SELECT 'invalid_sessions', (SELECT count(*) FROM session_steps WHERE session_id IS NOT NULL
        AND (max_step IS NULL OR min_step <> 1 OR distinct_steps <> max_step))
    UNION ALL SELECT 'valid_sessions', (SELECT count(DISTINCT session_id) FROM cleaned)
    UNION ALL SELECT 'cleaned_rows', (SELECT count(*) FROM cleaned WHERE session_id IS NOT NULL)
)
