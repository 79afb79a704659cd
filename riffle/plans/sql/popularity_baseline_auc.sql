WITH {{canonical_plays}},
s AS (SELECT *, (CAST(user_id AS BIGINT) * 31 + artist_id) % 10 = 0 AS is_test FROM plays),
sc AS (SELECT artist_id, coalesce(sum(play_count) FILTER (WHERE NOT is_test), 0) AS score FROM s GROUP BY artist_id),
n_cat AS (SELECT count(*) AS n FROM sc),
pos AS (SELECT DISTINCT user_id, artist_id FROM s WHERE is_test),
n_pos AS (SELECT user_id, count(*) AS n_pos FROM pos GROUP BY user_id),
correct AS (
    SELECT p.user_id, count(*) AS c
    FROM pos p
    JOIN sc ps ON ps.artist_id = p.artist_id
    JOIN sc ns ON ns.score < ps.score
    WHERE NOT EXISTS (SELECT 1 FROM pos q WHERE q.user_id = p.user_id AND q.artist_id = ns.artist_id)
    GROUP BY p.user_id
)
SELECT user_id, n_pos, n_cat.n - n_pos AS n_neg, coalesce(c, 0) / (n_pos * (n_cat.n - n_pos)) AS auc
FROM n_pos CROSS JOIN n_cat LEFT JOIN correct USING (user_id)
WHERE n_cat.n - n_pos > 0
