SELECT events, duration_band, count(*) AS sessions, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed
FROM (SELECT session_id, count(*) AS events, coalesce(max(funnel_step_num) = 5, false) AS completed,
    CASE WHEN min(timestamp_std) IS NULL THEN 'no_time'
         WHEN date_diff('minute', strptime(min(timestamp_std), '%Y-%m-%d %H:%M'), strptime(max(timestamp_std), '%Y-%m-%d %H:%M')) < 5 THEN '0_to_5'
         WHEN date_diff('minute', strptime(min(timestamp_std), '%Y-%m-%d %H:%M'), strptime(max(timestamp_std), '%Y-%m-%d %H:%M')) < 30 THEN '5_to_30'
         WHEN date_diff('minute', strptime(min(timestamp_std), '%Y-%m-%d %H:%M'), strptime(max(timestamp_std), '%Y-%m-%d %H:%M')) < 120 THEN '30_to_120'
         ELSE 'over_120' END AS duration_band
    FROM cleaned GROUP BY session_id)
GROUP BY events, duration_band
