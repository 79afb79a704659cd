WITH {{canonical_plays}}, {{listens}},
hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, played_at) AS window_start, artist_id, received_at
    FROM canonical_listens
)
SELECT window_start, artist_id,
       count(*) FILTER (WHERE received_at <= window_start + INTERVAL 25 HOUR) AS listens,
       count(*) FILTER (WHERE received_at > window_start + INTERVAL 25 HOUR) AS late_dropped
FROM hourly GROUP BY window_start, artist_id
