SELECT
    file_path,
    modified_at,
    feed,
    if(count(reason) > 0, 'refused', 'loaded') AS status,
    count(line_no) AS records,
    count(reason) AS bad_records,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    if(count(reason) > 0, 0, count(line_no)) AS rows_loaded
FROM (SELECT DISTINCT file_path, modified_at, feed FROM feed_lines)
LEFT JOIN judged_records USING (file_path, modified_at, feed)
GROUP BY file_path, modified_at, feed
