SELECT * FROM cleaned WHERE session_id IS NOT NULL
