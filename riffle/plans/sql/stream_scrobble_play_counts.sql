WITH {{canonical_plays}}, {{listens}}
SELECT user_id, artist_id, count(*) AS listens, max(played_at) AS last_played
FROM canonical_listens GROUP BY user_id, artist_id
