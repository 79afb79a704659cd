WITH {{canonical_plays}}
SELECT bad_id, good_id, line_id, n_lines FROM alias_map
