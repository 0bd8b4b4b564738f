-- The whole chain of rules. Needs `videos` and `files`; gives all `fits` and the winning `matches`.
-- include name_fits
, fits AS (
    SELECT * FROM name_fits
    UNION ALL
    SELECT account_id, scope, url, title, file_name, 'ledger', [2, line_no, 0]
    FROM videos JOIN pairs USING (account_id, url) JOIN files USING (account_id, scope, file_name)
    WHERE video_id <> ''
),
matches AS (
    SELECT v.*, f.method, f.file_name
    FROM videos v LEFT JOIN fits f
      ON v.account_id = f.account_id AND v.scope = f.scope AND v.url = f.url
     AND v.title IS NOT DISTINCT FROM f.title
    QUALIFY row_number() OVER (PARTITION BY v.account_id, v.scope, v.url, v.title
                               ORDER BY f.preference, f.file_name) = 1
)
