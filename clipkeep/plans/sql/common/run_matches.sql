-- Each run's videos against the folder as that run found it.
-- include tables
, videos AS (SELECT *, run_no AS scope FROM run_videos),
files AS (SELECT *, run_no AS scope FROM scanned WHERE phase = 'before'),
-- include chain
