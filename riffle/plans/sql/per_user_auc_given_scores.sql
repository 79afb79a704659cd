WITH {{canonical_plays}}, {{rule_scores}},
counts AS (
    SELECT user_id, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg
    FROM scored GROUP BY user_id
),
correct AS (
    SELECT a.user_id, count(*) AS n_correct
    FROM scored a JOIN scored b ON a.user_id = b.user_id AND a.pos AND NOT b.pos AND a.score > b.score
    GROUP BY a.user_id
)
SELECT user_id, n_pos, n_neg, n_pos * n_neg AS n_pairs, coalesce(n_correct, 0) AS n_correct,
       coalesce(n_correct, 0) / (n_pos * n_neg) AS auc
FROM counts LEFT JOIN correct USING (user_id)
WHERE n_pos > 0 AND n_neg > 0
