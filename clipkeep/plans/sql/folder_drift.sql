WITH
-- include changes
SELECT account_id, run_no,
       count(*) FILTER (change_kind = 'added') AS added,
       count(*) FILTER (change_kind = 'removed') AS removed,
       count(*) FILTER (change_kind = 'changed') AS changed,
       count(*) FILTER (change_kind = 'removed' AND is_media) AS lost_videos,
       coalesce(sum(old_bytes) FILTER (change_kind = 'removed' AND is_media), 0)::BIGINT
           AS lost_bytes
FROM changes JOIN file_names USING (file_name)
WHERE phase = 'before'
GROUP BY ALL
