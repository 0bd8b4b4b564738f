WITH
-- include tables
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY pairs.line_no) AS line_no,
       url, file_name, pairs.line_no AS old_line_no
FROM pairs LEFT JOIN current_files USING (account_id, file_name)
WHERE url <> '' AND file_name <> ''
  AND (step IS NOT NULL OR account_id NOT IN (SELECT account_id FROM scans))
