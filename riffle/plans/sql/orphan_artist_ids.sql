WITH {{canonical_plays}}
SELECT artist_id, sum(play_count) AS total_plays, count(DISTINCT user_id) AS n_listeners, count(*) AS n_lines
FROM plays
WHERE artist_id NOT IN (SELECT artist_id FROM name_valid WHERE artist_id IS NOT NULL)
GROUP BY artist_id
