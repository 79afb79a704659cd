WITH rows AS (
    SELECT CAST(played_at AS DATE) AS day, scrobble_id, epoch_us(received_at) - epoch_us(played_at) AS d
    FROM scrobbles
)
SELECT day, count(*) AS n_rows, count(DISTINCT scrobble_id) AS n_distinct_ids,
       count(*) FILTER (WHERE d >= 0 AND d <= 3600000000) AS n_on_time,
       count(*) FILTER (WHERE d > 3600000000 AND d <= 86400000000) AS n_late,
       count(*) FILTER (WHERE d > 86400000000) AS n_very_late,
       count(*) FILTER (WHERE d < 0) AS n_early,
       CAST(max(trunc(d / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM rows GROUP BY day
