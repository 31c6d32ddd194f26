WITH versions AS (
    SELECT
        file_path,
        modified_at,
        run_date,
        list(row(line_no, line_text) ORDER BY line_no) AS content,
        count(*) FILTER (line_no > 1) AS body_lines,
        modified_at < max(modified_at) OVER (PARTITION BY file_path, run_date) AS overwritten
    FROM feed_lines
    GROUP BY file_path, modified_at, run_date
)
SELECT
    file_path,
    modified_at,
    run_date,
    CASE
        WHEN overwritten THEN 'overwritten'
        WHEN content = lag(content) OVER (PARTITION BY file_path, overwritten ORDER BY modified_at)
            THEN 'unchanged'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', body_lines, 0) AS lines_loaded
FROM versions
