-- Every file and method that a name rule accepts for a video. Needs `videos` and `files`, which
-- are compared where account_id and scope agree. The least `preference` wins.
name_fits AS (
    SELECT account_id, scope, url, title, file_name, unnest(accepted, max_depth := 2)
    FROM (
        SELECT v.account_id, v.scope, url, title, file_name,
               NOT is_generic AND title_rank IS NOT NULL AS by_title,
               list_position([title, title || '_HD', title || '_FULL_HD', title || '_HQ',
                              title || '_FULL'], stem) AS suffix_rank,
               list_filter([
                   CASE WHEN is_media AND contains(stem, video_id)
                        THEN {method: 'id', preference: [1, media_rank, 0]} END,
                   CASE WHEN by_title AND suffix_rank IS NOT NULL
                        THEN {method: 'exact', preference: [3, title_rank, suffix_rank]} END,
                   CASE WHEN by_title AND starts_with(stem, title)
                        THEN {method: 'prefix', preference: [3, title_rank, 6]} END,
                   CASE WHEN by_title AND length(title) > 20 AND starts_with(stem, left(title, 20))
                        THEN {method: 'trunc20', preference: [4, title_rank, 0]} END,
                   CASE WHEN by_title AND length(title) > 15 AND starts_with(stem, left(title, 15))
                             AND starts_with(lower(bare_stem), lower(left(title, 15)))
                             AND length(bare_stem) <= length(title)
                        THEN {method: 'trunc15', preference: [5, title_rank, 0]} END
               ], lambda fit: fit IS NOT NULL) AS accepted
        FROM videos v JOIN files f ON v.account_id = f.account_id AND v.scope = f.scope
        WHERE video_id <> '' AND (contains(stem, video_id) OR starts_with(stem, left(title, 15)))
    )
)
