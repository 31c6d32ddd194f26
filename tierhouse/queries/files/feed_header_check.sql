WITH declared AS (
    SELECT feed, list(column_name ORDER BY field_no) AS names FROM declared_columns GROUP BY feed
),
lines AS (
    SELECT
        *,
        [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields]
            AS folded
    FROM feed_lines JOIN declared USING (feed)
)
SELECT
    file_path,
    modified_at,
    feed,
    CASE
        WHEN bool_or(line_no = 1 AND folded = names) THEN 'ok'
        WHEN bool_or(line_no = 1 AND list_sort(folded) = list_sort(names)) THEN 'reordered'
        ELSE 'different'
    END AS header_status,
    count(*) FILTER (is_record AND len(fields) < len(names)) AS short_records,
    count(*) FILTER (is_record AND len(fields) > len(names)) AS long_records,
    count(*) FILTER (is_record AND fields IS NULL) AS broken_records
FROM lines
GROUP BY file_path, modified_at, feed
