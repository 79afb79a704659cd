WITH {{canonical_plays}},
totals AS (SELECT artist_id, sum(play_count) AS total_plays FROM plays GROUP BY artist_id),
ranked AS (SELECT artist_id, total_plays, row_number() OVER (ORDER BY total_plays DESC, artist_id) AS rank FROM totals)
SELECT CAST(r.rank AS INTEGER) AS rank, r.artist_id, n.name, r.total_plays
FROM ranked r LEFT JOIN names n USING (artist_id)
WHERE r.rank <= 10
