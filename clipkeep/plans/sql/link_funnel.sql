WITH
-- include tables
, urls AS (
    SELECT account_id, run_no, url, verdict, verdict IN ('valid', 'rejected') AS is_candidate,
           min(link_no) AS link_no, count(*) AS found
    FROM links GROUP BY ALL
)
SELECT account_id, run_no, sum(found)::BIGINT AS link_count,
       count(*) FILTER (is_candidate) AS candidate_count,
       count(*) FILTER (verdict = 'valid') AS valid_count,
       count(*) FILTER (verdict = 'rejected') AS rejected_count,
       coalesce(list(url ORDER BY link_no) FILTER (is_candidate), [])[:5] AS first_candidates,
       greatest(candidate_count - 5, 0) AS more_count,
       coalesce(list(url ORDER BY link_no) FILTER (verdict = 'rejected'), [])[:5] AS first_rejected
FROM urls
GROUP BY account_id, run_no
