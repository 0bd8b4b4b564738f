WITH
-- include tables
SELECT account_id, line_no, url, file_name,
       CASE WHEN coalesce(stripped, '') = '' THEN 'blank'
            WHEN url IS NULL THEN 'no_separator'
            WHEN url = '' OR file_name = '' THEN 'empty_side'
            WHEN line_no > min(line_no) OVER (PARTITION BY account_id, url, file_name) THEN 'repeat'
            WHEN step IS NULL THEN 'file_missing'
            WHEN count(DISTINCT nullif(url, '')) OVER (PARTITION BY account_id, file_name) > 1
                THEN 'file_shared'
            ELSE 'ok' END AS status
FROM lines LEFT JOIN current_files USING (account_id, file_name)
