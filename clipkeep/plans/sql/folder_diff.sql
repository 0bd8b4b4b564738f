WITH
-- include changes
SELECT account_id, run_no, phase, file_name, change_kind, old_bytes, new_bytes FROM changes
