SELECT platform, count(*) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
    CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT platform, user_id, count(*) AS n FROM facts WHERE completed AND user_id <> 'GUEST' GROUP BY ALL)
GROUP BY platform
