SELECT event_type, count(*) AS n_rows, min("timestamp") AS example
FROM standardized WHERE timestamp_std IS NULL GROUP BY event_type
