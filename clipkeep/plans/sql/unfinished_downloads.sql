WITH
-- include tables
, unfinished AS (
    SELECT *, left(file_name, -length('.crdownload')) AS target_name
    FROM new_entries WHERE ends_with(file_name, '.crdownload')
)
SELECT u.account_id, u.run_no, u.file_name, target_name, u.size_bytes AS partial_bytes,
       CASE WHEN u.step = u.last_step THEN 'unknown'
            WHEN same.file_name IS NOT NULL THEN 'hanging'
            WHEN done.file_name IS NOT NULL THEN 'completed'
            ELSE 'vanished' END AS fate,
       CASE WHEN fate = 'completed' THEN done.size_bytes END AS final_bytes
FROM unfinished u
LEFT JOIN scanned same
  ON same.account_id = u.account_id AND same.step = u.step + 1 AND same.file_name = u.file_name
LEFT JOIN scanned done
  ON done.account_id = u.account_id AND done.step = u.step + 1 AND done.file_name = target_name
