WITH
-- include tables
SELECT account_id, url, page_id, run_no, fetched_at,
       min(fetched_at) OVER (PARTITION BY account_id, url) AS first_fetched_at,
       length(html) AS html_length, sha256(html) AS html_sha256
FROM video_pages, settings
WHERE regexp_replace(url, padding, '') <> '' AND regexp_replace(html, padding, '') <> ''
  AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, url ORDER BY fetched_at DESC, page_id DESC) = 1
