WITH {{canonical_plays}}
SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS artist_idx, count(DISTINCT user_id) AS n_users
FROM plays GROUP BY artist_id
