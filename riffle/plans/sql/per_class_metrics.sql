WITH {{observations}}
SELECT cover_type, n_actual, n_predicted, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM per_class_f1
