WITH {{canonical_plays}}
SELECT line_id, user_id, artist_id, play_count FROM plays
