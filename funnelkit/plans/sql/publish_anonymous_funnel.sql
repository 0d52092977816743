-- Groups of five customers or more, each level over the sessions that the finer ones left.
, s0 AS (
    SELECT session_id, platform, device, area, max_step, coalesce(user_id, chr(0)) AS who, CAST(session_start AS DATE) AS d,
        CAST(date_trunc('week', session_start) AS DATE) AS w, CAST(date_trunc('month', session_start) AS DATE) AS m
    FROM facts WHERE session_start IS NOT NULL),
g1 AS (SELECT *, (SELECT count(DISTINCT who) FROM s0 o WHERE o.d = s.d AND o.platform IS NOT DISTINCT FROM s.platform
    AND o.device IS NOT DISTINCT FROM s.device AND o.area IS NOT DISTINCT FROM s.area) AS n FROM s0 s),
g2 AS (SELECT * EXCLUDE (n), (SELECT count(DISTINCT who) FROM g1 o WHERE o.n < 5 AND o.w = s.w AND o.platform IS NOT DISTINCT FROM s.platform
    AND o.device IS NOT DISTINCT FROM s.device AND o.area IS NOT DISTINCT FROM s.area) AS n FROM g1 s WHERE n < 5),
g3 AS (SELECT * EXCLUDE (n), (SELECT count(DISTINCT who) FROM g2 o WHERE o.n < 5 AND o.w = s.w AND o.platform IS NOT DISTINCT FROM s.platform
    AND o.device IS NOT DISTINCT FROM s.device) AS n FROM g2 s WHERE n < 5),
g4 AS (SELECT * EXCLUDE (n), (SELECT count(DISTINCT who) FROM g3 o WHERE o.n < 5 AND o.m = s.m AND o.platform IS NOT DISTINCT FROM s.platform
    AND o.device IS NOT DISTINCT FROM s.device) AS n FROM g3 s WHERE n < 5),
g5 AS (SELECT * EXCLUDE (n), (SELECT count(DISTINCT who) FROM g4 o WHERE o.n < 5 AND o.m = s.m
    AND o.platform IS NOT DISTINCT FROM s.platform) AS n FROM g4 s WHERE n < 5),
published AS (
    SELECT 1 AS level, d AS period_start, platform, device, area, max_step FROM g1 WHERE n >= 5
    UNION ALL SELECT 2, w, platform, device, area, max_step FROM g2 WHERE n >= 5
    UNION ALL SELECT 3, w, platform, device, NULL, max_step FROM g3 WHERE n >= 5
    UNION ALL SELECT 4, m, platform, device, NULL, max_step FROM g4 WHERE n >= 5
    UNION ALL SELECT 5, m, platform, NULL, NULL, max_step FROM g5 WHERE n >= 5)
SELECT level, period_start, platform, device, area, count(*) AS sessions,
    count(*) FILTER (WHERE max_step >= 2) AS reached_2, count(*) FILTER (WHERE max_step >= 3) AS reached_3,
    count(*) FILTER (WHERE max_step >= 4) AS reached_4, count(*) FILTER (WHERE max_step >= 5) AS reached_5
FROM published GROUP BY level, period_start, platform, device, area
