-- The videos of each account's latest run against its current folder.
-- include tables
, videos AS (
    SELECT *, 0 AS scope FROM run_videos QUALIFY run_no = max(run_no) OVER (PARTITION BY account_id)
),
files AS (SELECT *, 0 AS scope FROM current_files),
-- include chain
