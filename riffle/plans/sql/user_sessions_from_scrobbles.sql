WITH {{canonical_plays}}, {{listens}},
spaced AS (
    SELECT l.user_id, l.played_at, coalesce(a.good_id, l.artist_id) AS artist_id,
           lag(l.played_at) OVER (PARTITION BY l.user_id ORDER BY l.played_at) AS before
    FROM first_delivery l LEFT JOIN alias_map a ON l.artist_id = a.bad_id
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR played_at - before >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY played_at) AS session
    FROM spaced
)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
       (epoch_us(max(played_at)) - epoch_us(min(played_at))) // 1000000 AS length_seconds,
       count(*) AS n_listens, count(DISTINCT artist_id) AS n_artists
FROM numbered GROUP BY user_id, session
