WITH {{canonical_plays}},
totals AS (
    SELECT artist_id, sum(play_count) AS total_plays, count(DISTINCT user_id) AS n_listeners, count(*) AS n_lines
    FROM plays GROUP BY artist_id
)
SELECT t.artist_id, n.name, t.total_plays, t.n_listeners, t.n_lines,
       rank() OVER (ORDER BY t.total_plays DESC) AS rank
FROM totals t LEFT JOIN names n USING (artist_id)
