SELECT date_trunc('hour', clicked_at) AS hour_start, count(*) AS request_count,
       count(DISTINCT account_id) AS account_count, count(*) FILTER (had_popup) AS popup_count,
       count(*) FILTER (checked_at IS NULL) AS unchecked_count,
       count(*) FILTER (received_at > clicked_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM download_requests)
GROUP BY ALL
