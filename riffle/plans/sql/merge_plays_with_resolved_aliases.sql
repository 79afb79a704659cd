WITH RECURSIVE {{canonical_plays}}, {{alias_closure}},
resolved AS (
    SELECT p.user_id, coalesce(c.final_id, p.artist_id) AS artist_id, p.play_count
    FROM play_valid p LEFT JOIN closure c ON p.artist_id = c.bad_id
    WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
)
SELECT user_id, artist_id, sum(play_count) AS play_count, count(*) AS n_lines
FROM resolved GROUP BY user_id, artist_id
