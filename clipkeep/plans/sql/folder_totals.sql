WITH
-- include tables
SELECT account_id, coalesce(current_files.extension, 'all') AS extension, count(*) AS file_count,
       coalesce(sum(size_bytes) FILTER (is_file), 0)::BIGINT AS total_bytes,
       round_even(total_bytes * 100 / 1024 ** 3, 0) / 100 AS total_gib
FROM current_files
WHERE is_media
GROUP BY CUBE (account_id, current_files.extension)
