WITH {{canonical_plays}}
SELECT user_id, artist_id, sum(play_count) AS play_count, count(*) AS n_lines
FROM plays GROUP BY user_id, artist_id
