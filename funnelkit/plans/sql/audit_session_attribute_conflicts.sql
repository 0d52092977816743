SELECT session_id, attribute, CAST(count(*) AS BIGINT) AS distinct_values,
    list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS example_values
FROM (
    SELECT DISTINCT session_id, attribute, value FROM (
        SELECT session_id, 'user_id' AS attribute, user_id AS value FROM unique_rows
        UNION ALL SELECT session_id, 'platform', platform FROM unique_rows
        UNION ALL SELECT session_id, 'device', device FROM unique_rows
        UNION ALL SELECT session_id, 'area', area FROM unique_rows
    ) WHERE session_id IS NOT NULL
)
GROUP BY session_id, attribute HAVING count(*) > 1
