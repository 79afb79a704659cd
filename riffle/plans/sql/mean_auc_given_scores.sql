WITH {{canonical_plays}}, {{rule_scores}},
modes AS (
    SELECT 'nan' AS cold_start, * FROM scored
    UNION ALL
    SELECT 'drop', * FROM scored WHERE NOT isnan(score)
),
counts AS (
    SELECT cold_start, user_id, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg
    FROM modes GROUP BY cold_start, user_id
),
correct AS (
    SELECT a.cold_start, a.user_id, count(*) AS n_correct
    FROM modes a JOIN modes b
      ON a.cold_start = b.cold_start AND a.user_id = b.user_id AND a.pos AND NOT b.pos AND a.score > b.score
    GROUP BY a.cold_start, a.user_id
),
per_user AS (
    SELECT cold_start, coalesce(n_correct, 0) / (n_pos * n_neg) AS auc
    FROM counts LEFT JOIN correct USING (cold_start, user_id)
    WHERE n_pos > 0 AND n_neg > 0
)
SELECT m.cold_start, avg(p.auc) AS mean_auc, count(p.auc) AS n_users
FROM (VALUES ('nan'), ('drop')) m(cold_start) LEFT JOIN per_user p USING (cold_start)
GROUP BY m.cold_start
