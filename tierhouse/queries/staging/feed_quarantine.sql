SELECT file_path, modified_at, line_no, feed, reason, field_no, line_text
FROM judged_records
WHERE reason IS NOT NULL
