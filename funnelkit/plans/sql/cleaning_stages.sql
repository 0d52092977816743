-- Reference definitions of the cleaning stages and session facts, in DuckDB SQL over
-- views named order_events, menu_items, daily_weather and platform_fees. Every
-- reference query starts with these common table expressions.
WITH unique_rows AS (
    SELECT DISTINCT session_id, user_id, event_type, item_id, "timestamp", platform, device, area, order_value
    FROM order_events
),
classified AS (
    SELECT *,
        CASE
            WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN 'canonical'
            WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 'iso'
            WHEN regexp_full_match("timestamp", '\d{1,2}:\d{2}[AP]M, [A-Za-z]+ \d{1,2}(st|nd|rd|th) \d{4}') THEN 'upper'
            WHEN event_type = 'order_complete'
                AND regexp_full_match("timestamp", '\d{1,2}:\d{2}\s*[ap]m,\s*[A-Za-z]+\s+\d{1,2}(st|nd|rd|th)\s+\d{4}') THEN 'lower'
            ELSE 'unparsed'
        END AS fmt
    FROM unique_rows
),
fielded AS (
    SELECT *,
        CASE WHEN fmt IN ('canonical', 'iso') THEN TRY_CAST(substr("timestamp", 1, 4) AS INTEGER)
             WHEN fmt IN ('upper', 'lower') THEN TRY_CAST(regexp_extract("timestamp", '(\d{4})$', 1) AS INTEGER) END AS y,
        CASE WHEN fmt IN ('canonical', 'iso') THEN TRY_CAST(substr("timestamp", 6, 2) AS INTEGER)
             WHEN fmt IN ('upper', 'lower') THEN
                CASE lower(regexp_extract("timestamp", ',\s*([A-Za-z]+)', 1))
                    WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
                    WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
                    WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
                END END AS mo,
        CASE WHEN fmt IN ('canonical', 'iso') THEN TRY_CAST(substr("timestamp", 9, 2) AS INTEGER)
             WHEN fmt IN ('upper', 'lower') THEN TRY_CAST(regexp_extract("timestamp", '(\d{1,2})(st|nd|rd|th)\s+\d{4}$', 1) AS INTEGER) END AS d,
        CASE WHEN fmt IN ('canonical', 'iso') THEN TRY_CAST(substr("timestamp", 12, 2) AS INTEGER)
             WHEN fmt IN ('upper', 'lower') THEN
                CASE WHEN TRY_CAST(regexp_extract("timestamp", '^(\d{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12 THEN
                    TRY_CAST(regexp_extract("timestamp", '^(\d{1,2}):', 1) AS INTEGER) % 12
                    + CASE WHEN upper(regexp_extract("timestamp", '^\d{1,2}:\d{2}\s*([APap])', 1)) = 'P' THEN 12 ELSE 0 END
                END END AS h,
        CASE WHEN fmt IN ('canonical', 'iso') THEN TRY_CAST(substr("timestamp", 15, 2) AS INTEGER)
             WHEN fmt IN ('upper', 'lower') THEN TRY_CAST(regexp_extract("timestamp", '^\d{1,2}:(\d{2})', 1) AS INTEGER) END AS mi,
        CASE WHEN fmt = 'iso' THEN TRY_CAST(substr("timestamp", 18, 2) AS INTEGER) ELSE 0 END AS s
    FROM classified
),
standardized AS (
    SELECT session_id, user_id, event_type, item_id, "timestamp", platform, device, area, order_value,
        CAST(1 AS BIGINT) AS rn,
        CASE WHEN real_time THEN make_timestamp(y, mo, d, h, mi, s) END AS parsed_ts,
        CASE WHEN real_time THEN strftime(make_timestamp(y, mo, d, h, mi, 0), '%Y-%m-%d %H:%M') END AS timestamp_std,
        fmt
    FROM (
        SELECT *,
            fmt <> 'unparsed' AND mo BETWEEN 1 AND 12 AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
                AND s BETWEEN 0 AND 59 AND d >= 1
                AND d <= CASE WHEN mo = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                              WHEN mo IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS real_time
        FROM fielded
    )
),
stepped AS (
    SELECT *,
        CASE event_type WHEN 'menu_view' THEN 1 WHEN 'item_added' THEN 2 WHEN 'cart_review' THEN 3
            WHEN 'payment_attempt' THEN 4 WHEN 'order_complete' THEN 5 ELSE 999 END AS funnel_step
    FROM standardized
),
ordered AS (
    SELECT session_id, user_id, event_type, funnel_step, timestamp_std,
        max(timestamp_std) OVER (PARTITION BY session_id ORDER BY funnel_step, timestamp_std NULLS LAST,
            user_id NULLS LAST, item_id NULLS LAST, event_type NULLS LAST, platform NULLS LAST,
            device NULLS LAST, area NULLS LAST, order_value NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timestamp_funnel_aligned,
        item_id, platform, device, area, order_value,
        row_number() OVER (PARTITION BY session_id ORDER BY funnel_step, timestamp_std NULLS LAST,
            user_id NULLS LAST, item_id NULLS LAST, event_type NULLS LAST, platform NULLS LAST,
            device NULLS LAST, area NULLS LAST, order_value NULLS LAST) AS funnel_row_num
    FROM stepped
),
numbered AS (
    SELECT *, CASE WHEN funnel_step BETWEEN 1 AND 5 THEN funnel_step END AS funnel_step_num FROM ordered
),
session_steps AS (
    SELECT session_id, min(funnel_step_num) AS min_step, max(funnel_step_num) AS max_step,
        count(DISTINCT funnel_step_num) AS distinct_steps
    FROM numbered GROUP BY session_id
),
cleaned AS (
    SELECT n.* FROM numbered n
    JOIN session_steps q ON n.session_id = q.session_id
    WHERE q.min_step = 1 AND q.distinct_steps = q.max_step
),
valued_facts AS (
    SELECT session_id,
        arg_min_null(user_id, funnel_row_num) AS user_id,
        arg_min_null(platform, funnel_row_num) AS platform,
        arg_min_null(device, funnel_row_num) AS device,
        arg_min_null(area, funnel_row_num) AS area,
        strptime(min(timestamp_funnel_aligned), '%Y-%m-%d %H:%M') AS session_start,
        CAST(max(funnel_step_num) AS INTEGER) AS max_step,
        coalesce(max(funnel_step_num) = 5, false) AS completed,
        max(CASE WHEN funnel_step_num = 5 THEN order_value END) AS order_value
    FROM cleaned GROUP BY session_id
),
facts AS (
    SELECT session_id, user_id, platform, device, area, session_start, max_step, completed FROM valued_facts
),
weather_days AS (
    SELECT DISTINCT ON (date) date, city, temperature_c, condition FROM daily_weather ORDER BY date
),
weathered AS (
    SELECT f.*, CAST(f.session_start AS DATE) AS weather_date, w.city, w.temperature_c, w.condition
    FROM facts f LEFT JOIN weather_days w ON CAST(f.session_start AS DATE) = w.date
),
baskets AS (
    SELECT DISTINCT c.session_id, c.item_id FROM cleaned c JOIN menu_items m ON c.item_id = m.item_id
    WHERE c.funnel_step_num = 2
)
