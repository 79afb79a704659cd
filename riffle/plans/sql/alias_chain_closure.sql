WITH RECURSIVE {{canonical_plays}}, {{alias_closure}}
SELECT bad_id, final_id, hops, in_cycle FROM closure
