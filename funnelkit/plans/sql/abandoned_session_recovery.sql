-- Each abandoned session's earliest order of the same customer within a day.
, started AS (
    SELECT * FROM facts WHERE session_id IS NOT NULL AND session_start IS NOT NULL AND user_id IS DISTINCT FROM 'GUEST'),
followed AS (
    SELECT a.session_id, any_value(a.platform) AS platform, any_value(a.max_step) AS last_step,
        arg_min(struct_pack(p := o.platform), (o.session_start, o.session_id)) FILTER (WHERE o.session_id IS NOT NULL) AS o
    FROM started a LEFT JOIN started o ON o.completed AND o.user_id = a.user_id
        AND o.session_start BETWEEN a.session_start AND a.session_start + INTERVAL 24 HOUR
    WHERE NOT a.completed GROUP BY a.session_id)
SELECT platform, last_step, o.p AS order_platform, count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY platform, last_step) AS share
FROM followed GROUP BY platform, last_step, o.p
