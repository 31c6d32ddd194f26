WITH delivered AS (
    SELECT DISTINCT file_path, feed, run_date FROM feed_lines
)
SELECT file_path, feed, runs.run_date, max(delivered.run_date) AS last_delivery
FROM (SELECT DISTINCT feed, run_date FROM delivered) AS runs JOIN delivered USING (feed)
WHERE delivered.run_date <= runs.run_date
GROUP BY file_path, feed, runs.run_date
HAVING last_delivery < runs.run_date
