WITH
-- include tables
, paired AS (
    SELECT account_id, run_no, request_id, url, min(file_name) AS file_name
    FROM requests JOIN new_entries USING (account_id, run_no)
    WHERE NOT is_hidden AND modified_at BETWEEN clicked_at AND checked_at
    GROUP BY ALL
),
missing AS (
    SELECT *
    FROM (SELECT *, regexp_replace(url || '|' || file_name, padding, '', 'g') AS stripped
          FROM paired, settings)
    ANTI JOIN lines USING (account_id, stripped)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY account_id, stripped)
),
ends AS (SELECT account_id, max(line_no) AS last_line_no FROM lines GROUP BY ALL)
SELECT account_id, stripped AS line,
       coalesce(last_line_no, 0) + row_number() OVER (PARTITION BY account_id ORDER BY request_id)
           AS line_no,
       run_no, request_id, url, file_name
FROM missing LEFT JOIN ends USING (account_id)
