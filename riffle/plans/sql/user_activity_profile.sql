WITH {{canonical_plays}},
pairs AS (
    SELECT user_id, artist_id, sum(play_count) AS c, count(*) AS n
    FROM plays GROUP BY user_id, artist_id
),
best AS (
    SELECT user_id, artist_id, c,
           row_number() OVER (PARTITION BY user_id ORDER BY c DESC, artist_id ASC) AS pos
    FROM pairs
)
SELECT p.user_id, sum(p.c) AS total_plays, count(*) AS n_artists, sum(p.n) AS n_lines,
       any_value(b.artist_id) AS top_artist,
       CASE WHEN sum(p.c) > 0 THEN any_value(b.c) / sum(p.c) END AS top_share
FROM pairs p JOIN best b ON b.user_id = p.user_id AND b.pos = 1
GROUP BY p.user_id
