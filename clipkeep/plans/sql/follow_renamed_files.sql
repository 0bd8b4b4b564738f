WITH RECURSIVE
-- include tables
, earlier AS (SELECT * REPLACE (step + 1 AS step) FROM scanned WHERE step < last_step),
vanished AS (
    SELECT * FROM earlier ANTI JOIN scanned USING (account_id, step, file_name) WHERE is_file
    QUALIFY count(*) OVER (PARTITION BY account_id, step, size_bytes, modified_at) = 1
),
appeared AS (
    SELECT * FROM scanned ANTI JOIN earlier USING (account_id, step, file_name) WHERE is_file
    QUALIFY count(*) OVER (PARTITION BY account_id, step, size_bytes, modified_at) = 1
),
moves AS (
    SELECT account_id, step, file_name AS old_name, file_name AS new_name
    FROM earlier JOIN scanned USING (account_id, step, file_name)
    UNION ALL
    SELECT account_id, step, vanished.file_name, appeared.file_name
    FROM vanished JOIN appeared USING (account_id, step, size_bytes, modified_at)
),
trails AS (
    SELECT account_id, file_name, last_step, max(step) AS step, file_name AS name, 0 AS renames
    FROM scanned GROUP BY account_id, file_name, last_step HAVING max(step) < last_step
    UNION ALL
    SELECT t.account_id, t.file_name, t.last_step, m.step, m.new_name,
           t.renames + (m.new_name <> m.old_name)::INTEGER
    FROM trails t JOIN moves m
      ON m.account_id = t.account_id AND m.step = t.step + 1 AND m.old_name = t.name
)
SELECT account_id, url, file_name, max(name) FILTER (step = last_step) AS current_name,
       max(renames) AS rename_count
FROM pairs JOIN trails USING (account_id, file_name)
GROUP BY ALL
