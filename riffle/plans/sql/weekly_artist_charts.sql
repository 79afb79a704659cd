WITH {{canonical_plays}}, {{listens}},
weekly AS (
    SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, artist_id,
           count(DISTINCT user_id) AS n_listeners, count(*) AS n_listens
    FROM canonical_listens GROUP BY ALL
),
chart AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY week_start ORDER BY n_listeners DESC, n_listens DESC, artist_id) AS INTEGER) AS position
    FROM weekly QUALIFY position <= 100
)
SELECT c.week_start, c.position, c.artist_id, n.name, c.n_listeners, c.n_listens, l.position AS last_position,
       CAST(count(*) OVER (PARTITION BY c.artist_id ORDER BY c.week_start) AS INTEGER) AS weeks_on_chart
FROM chart c
LEFT JOIN chart l ON l.artist_id = c.artist_id AND l.week_start = c.week_start - INTERVAL 7 DAY
LEFT JOIN names n ON n.artist_id = c.artist_id
