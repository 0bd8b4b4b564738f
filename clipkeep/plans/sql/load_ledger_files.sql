WITH
-- include tables
, text_lines AS (
    SELECT account_id, [line_no, part_no] AS place, regexp_replace(part, padding, '', 'g') AS text
    FROM ledger_lines, settings,
         unnest(regexp_split_to_array(line, '[\r\n]')) WITH ORDINALITY parts(part, part_no)
),
given AS (
    SELECT account_id, place, split_part(text, '|', 1) AS url,
           substr(text, length(url) + 2) AS file_name
    FROM text_lines WHERE contains(text, '|')
)
SELECT account_id, url, file_name,
       row_number() OVER (PARTITION BY account_id ORDER BY min(place)) AS pair_no,
       count(*) AS line_count
FROM given
GROUP BY account_id, url, file_name
