WITH
-- include tables
, stays AS (
    SELECT account_id, file_name, min(step) AS first_step, count(*) AS scan_count,
           arg_max(size_bytes, step) AS size_bytes
    FROM (SELECT *, step - row_number() OVER (PARTITION BY account_id, file_name ORDER BY step)
                        AS scans_missed
          FROM scanned)
    GROUP BY account_id, file_name, scans_missed
)
SELECT s.account_id, file_name,
       row_number() OVER (PARTITION BY s.account_id, file_name ORDER BY first_step) AS stay_no,
       came.run_no AS from_run_no, came.phase AS from_phase,
       gone.run_no AS gone_run_no, gone.phase AS gone_phase, scan_count, size_bytes
FROM stays s
JOIN scans came ON came.account_id = s.account_id AND came.step = first_step
LEFT JOIN scans gone ON gone.account_id = s.account_id AND gone.step = first_step + scan_count
