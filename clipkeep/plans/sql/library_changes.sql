WITH
-- include tables
, runs AS (
    SELECT account_id, run_no,
           lag(run_no) OVER (PARTITION BY account_id ORDER BY run_no) AS previous_run_no
    FROM sync_runs SEMI JOIN run_videos USING (account_id, run_no)
    WHERE ended_at IS NOT NULL
    QUALIFY previous_run_no IS NOT NULL
),
later AS (
    SELECT runs.*, url, nullif(title, '') AS new_title
    FROM runs JOIN run_videos USING (account_id, run_no)
),
earlier AS (
    SELECT runs.*, url, nullif(title, '') AS old_title
    FROM runs JOIN run_videos v ON v.account_id = runs.account_id AND v.run_no = previous_run_no
)
SELECT account_id, run_no, url, previous_run_no,
       CASE WHEN earlier.url IS NULL THEN 'added'
            WHEN later.url IS NULL THEN 'removed'
            WHEN old_title <> new_title THEN 'retitled' END AS change_kind,
       old_title, new_title
FROM earlier FULL JOIN later USING (account_id, run_no, previous_run_no, url)
WHERE change_kind IS NOT NULL
