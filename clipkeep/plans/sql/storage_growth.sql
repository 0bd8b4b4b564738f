WITH
-- include tables
, totals AS (
    SELECT account_id, step, date_trunc('month', max(listed_at)) AS scan_month,
           count(*) FILTER (is_media) AS file_count,
           coalesce(sum(size_bytes) FILTER (is_media AND is_file), 0) AS size
    FROM scanned GROUP BY account_id, step
),
calendar AS (
    SELECT unnest(generate_series(min(scan_month), max(scan_month), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM totals
),
standing AS (
    SELECT * FROM calendar JOIN totals ON scan_month <= month_start
    QUALIFY step = max(step) OVER (PARTITION BY month_start, account_id)
)
SELECT month_start, count(*) AS account_count, sum(file_count)::BIGINT AS media_files,
       sum(size)::BIGINT AS media_bytes,
       media_bytes - lag(media_bytes) OVER (ORDER BY month_start) AS growth_bytes
FROM standing
GROUP BY month_start
