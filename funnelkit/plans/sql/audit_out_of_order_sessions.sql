SELECT session_id, count(*) AS moved_rows FROM ordered
WHERE funnel_step <> 999 AND timestamp_std IS NOT NULL AND timestamp_funnel_aligned > timestamp_std
GROUP BY session_id
