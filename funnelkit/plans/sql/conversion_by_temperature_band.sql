SELECT CASE WHEN temperature_c IS NULL THEN NULL WHEN temperature_c < 5 THEN 'below_5'
    WHEN temperature_c < 10 THEN '5_to_10' WHEN temperature_c < 15 THEN '10_to_15' ELSE '15_plus' END AS band, count(*) AS sessions,
    CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE completed) AS DOUBLE) / count(*) AS completion_rate
FROM weathered GROUP BY ALL
