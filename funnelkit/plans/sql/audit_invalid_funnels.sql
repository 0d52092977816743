SELECT session_id,
    CASE WHEN session_id IS NULL THEN 'null_session'
         WHEN max_step IS NULL THEN 'no_known_step'
         WHEN min_step <> 1 THEN 'missing_start'
         ELSE 'gap' END AS reason
FROM session_steps
WHERE session_id IS NULL OR max_step IS NULL OR min_step <> 1 OR distinct_steps <> max_step
