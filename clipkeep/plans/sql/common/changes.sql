-- include tables
-- What differs between each scan and the account's scan before.
, earlier AS (SELECT * REPLACE (step + 1 AS step) FROM scanned WHERE step < last_step),
compared AS (
    SELECT account_id, step, file_name, o.size_bytes AS old_bytes, n.size_bytes AS new_bytes,
           CASE WHEN o.file_name IS NULL THEN 'added'
                WHEN n.file_name IS NULL THEN 'removed'
                WHEN o.size_bytes <> n.size_bytes OR o.modified_at <> n.modified_at THEN 'changed'
           END AS change_kind
    FROM earlier o FULL JOIN scanned n USING (account_id, step, file_name)
),
changes AS (
    SELECT * FROM compared JOIN scans USING (account_id, step)
    WHERE change_kind IS NOT NULL AND NOT starts_with(file_name, '.')
      AND (step > 1 OR phase = 'after')
)
