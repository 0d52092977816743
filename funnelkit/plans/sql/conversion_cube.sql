SELECT platform, device, condition, CAST(grouping(platform, device, condition) AS INTEGER) AS grouping_id,
    count(*) AS sessions, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM weathered GROUP BY CUBE (platform, device, condition)
