SELECT CAST((SELECT count(*) FROM order_events) AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM unique_rows) AS BIGINT) AS unique_rows,
    CAST((SELECT count(*) FROM order_events) - (SELECT count(*) FROM unique_rows) AS BIGINT) AS duplicate_rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_events)) - (SELECT count(*) FROM unique_rows) AS BIGINT)
        AS redelivered_rows
