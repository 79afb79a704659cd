-- The fixed model-free scoring of canonical plays.
scored AS (
    SELECT user_id, play_count > 25 AS pos,
           CASE WHEN artist_id % 50 = 7 THEN 'NaN'::DOUBLE
                ELSE CAST((CAST(user_id AS BIGINT) * 7 + CAST(artist_id AS BIGINT) * 13) % 20
                          + CASE WHEN play_count > 25 THEN 5 ELSE 0 END AS DOUBLE) END AS score
    FROM plays
)
