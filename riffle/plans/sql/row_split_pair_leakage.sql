WITH {{canonical_plays}}
SELECT user_id, artist_id,
       count(*) FILTER (WHERE line_id % 10 <> 0) AS n_train_rows,
       count(*) FILTER (WHERE line_id % 10 = 0) AS n_test_rows,
       sum(play_count) FILTER (WHERE line_id % 10 <> 0) AS train_plays,
       sum(play_count) FILTER (WHERE line_id % 10 = 0) AS test_plays
FROM plays
GROUP BY user_id, artist_id
HAVING count(*) FILTER (WHERE line_id % 10 <> 0) > 0 AND count(*) FILTER (WHERE line_id % 10 = 0) > 0
