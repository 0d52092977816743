SELECT path, count(*) AS sessions, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM (
    SELECT session_id, string_agg(event_type, '>' ORDER BY timestamp_std NULLS LAST, funnel_row_num) AS path
    FROM (SELECT *, lag(event_type) OVER (PARTITION BY session_id ORDER BY timestamp_std NULLS LAST, funnel_row_num) AS prev
          FROM cleaned)
    WHERE prev IS NULL OR prev <> event_type
    GROUP BY session_id
) JOIN facts USING (session_id)
GROUP BY path
