WITH
-- include tables
, videos AS (SELECT *, run_no AS scope FROM run_videos),
files AS (SELECT *, run_no AS scope FROM new_entries WHERE NOT is_hidden),
-- include name_fits
, winners AS (
    SELECT name_fits.*, regexp_replace(url || '|' || file_name, padding, '', 'g') AS stripped
    FROM name_fits, settings
    QUALIFY row_number() OVER (PARTITION BY account_id, scope, url
                               ORDER BY preference, file_name) = 1
)
SELECT account_id, url, file_name, min(scope) AS run_no, arg_min(method, scope) AS method
FROM winners ANTI JOIN lines USING (account_id, stripped)
GROUP BY ALL
