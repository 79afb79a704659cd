WITH {{canonical_plays}}, {{listens}}
SELECT scrobble_id, user_id, artist_id, track, played_at, received_at, client FROM first_delivery
