WITH {{canonical_plays}}
SELECT line_id, artist_id, name FROM name_valid WHERE artist_id IS NOT NULL
