WITH {{canonical_plays}},
s AS (SELECT *, (CAST(user_id AS BIGINT) * 31 + artist_id) % 10 = 0 AS is_test FROM plays),
t AS (
    SELECT user_id,
           user_id NOT IN (SELECT user_id FROM s WHERE NOT is_test) AS cu,
           artist_id NOT IN (SELECT artist_id FROM s WHERE NOT is_test) AS ca
    FROM s WHERE is_test
),
pu AS (SELECT user_id, bool_and(cu OR ca) AS all_cold FROM t GROUP BY user_id)
SELECT (SELECT count(*) FROM t) AS n_test,
       (SELECT count(*) FILTER (WHERE cu) FROM t) AS n_cold_user,
       (SELECT count(*) FILTER (WHERE ca) FROM t) AS n_cold_artist,
       (SELECT count(*) FILTER (WHERE cu OR ca) FROM t) AS n_cold_any,
       (SELECT count(*) FROM pu) AS n_test_users,
       (SELECT count(*) FILTER (WHERE all_cold) FROM pu) AS n_cold_users_all
