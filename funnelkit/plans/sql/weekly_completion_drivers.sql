-- Shares and rates of each value in a week and the week before.
, used AS (
    SELECT CAST(date_trunc('week', session_start) AS DATE) AS week, * FROM weathered
    WHERE session_id IS NOT NULL AND session_start IS NOT NULL),
weeks AS (SELECT week, count(*) AS n, avg(CAST(completed AS INTEGER)) AS rate FROM used GROUP BY week),
weekly AS (
    SELECT week, dimension, value, count(*) AS n, avg(CAST(completed AS INTEGER)) AS rate FROM (
        SELECT week, completed, 'platform' AS dimension, platform AS value FROM used
        UNION ALL SELECT week, completed, 'device', device FROM used
        UNION ALL SELECT week, completed, 'area', area FROM used
        UNION ALL SELECT week, completed, 'condition', condition FROM used)
    GROUP BY ALL),
compared AS (
    SELECT a.week AS week_start, v.dimension, v.value, coalesce(x.n, 0) / b.n AS share_before,
        coalesce(y.n, 0) / a.n AS share_after, coalesce(x.rate, y.rate) AS rate_before,
        coalesce(y.rate, x.rate) AS rate_after, (a.rate + b.rate) / 2 AS overall
    FROM weeks a JOIN weeks b ON b.week = a.week - 7
    JOIN (SELECT DISTINCT dimension, value FROM weekly) v ON true
    LEFT JOIN weekly x ON x.week = b.week AND x.dimension = v.dimension AND x.value IS NOT DISTINCT FROM v.value
    LEFT JOIN weekly y ON y.week = a.week AND y.dimension = v.dimension AND y.value IS NOT DISTINCT FROM v.value
    WHERE x.n IS NOT NULL OR y.n IS NOT NULL)
SELECT * EXCLUDE (overall), (share_after - share_before) * ((rate_before + rate_after) / 2 - overall) AS mix_effect,
    (share_before + share_after) / 2 * (rate_after - rate_before) AS rate_effect
FROM compared
