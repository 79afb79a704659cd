-- Alias chains walked one step at a time; `path` holds the ids visited before `node`.
m AS (SELECT bad_id, good_id FROM alias_map WHERE bad_id <> good_id),
walk(start, node, steps, path, cyc) AS (
    SELECT bad_id, good_id, 1, [bad_id], false FROM m
    UNION ALL
    SELECT w.start, m.good_id, w.steps + 1, list_append(w.path, w.node),
           list_contains(list_append(w.path, w.node), m.good_id)
    FROM walk w JOIN m ON m.bad_id = w.node
    WHERE NOT w.cyc
),
closure AS (
    SELECT start AS bad_id,
           CASE WHEN cyc THEN list_min(list_slice(path, list_position(path, node), len(path))) ELSE node END AS final_id,
           CAST(CASE WHEN cyc THEN NULL ELSE steps END AS INTEGER) AS hops,
           cyc AS in_cycle
    FROM walk
    WHERE cyc OR node NOT IN (SELECT bad_id FROM m)
)
