SELECT
    file_path,
    nullif(regexp_extract(file_path, '(^|/)(customers|products|sales|stores|dimdates)\.csv$', 2), '') AS feed,
    modified_at,
    CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
    count(*) AS line_count,
    count(*) OVER (PARTITION BY file_path) AS versions
FROM landing_lines
GROUP BY file_path, modified_at
QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_path)
