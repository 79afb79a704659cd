WITH {{canonical_plays}},
most_active AS (
    SELECT user_id FROM plays GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT p.artist_id, n.name, sum(p.play_count) AS total_plays, count(*) AS n_lines
FROM plays p LEFT JOIN names n USING (artist_id)
WHERE p.user_id = (SELECT user_id FROM most_active)
GROUP BY p.artist_id, n.name
