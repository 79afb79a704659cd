WITH {{canonical_plays}}
SELECT bad_id, count(*) AS n_lines, count(DISTINCT good_id) AS n_targets,
       arg_max(good_id, line_id) AS winner, list_sort(list_distinct(list(good_id))) AS targets
FROM alias_valid
WHERE bad_id IS NOT NULL AND good_id IS NOT NULL
GROUP BY bad_id
HAVING count(DISTINCT good_id) >= 2
