WITH {{observations}}
SELECT sum(n_actual / (SELECT count(*) FROM rule_pred)
           * CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)
       AS weighted_f1
FROM per_class_f1
