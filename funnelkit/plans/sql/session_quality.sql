SELECT session_id, min_step, max_step, distinct_steps FROM session_steps WHERE max_step IS NOT NULL
