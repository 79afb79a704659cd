WITH lines AS (
    SELECT src_file,
           coalesce(regexp_full_match(value, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *')
                    AND TRY_CAST(split_part(value, ' ', 1) AS INTEGER) IS NOT NULL
                    AND TRY_CAST(split_part(value, ' ', 2) AS INTEGER) IS NOT NULL
                    AND TRY_CAST(split_part(value, ' ', 3) AS INTEGER) IS NOT NULL, false) AS valid,
           TRY_CAST(split_part(value, ' ', 3) AS INTEGER) AS play_count,
           line_id > min(line_id) OVER (PARTITION BY value) AS repeated
    FROM play_lines
)
SELECT src_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) FILTER (WHERE repeated) AS n_repeated,
       count(*) FILTER (WHERE valid AND play_count <= 0) AS n_nonpositive
FROM lines GROUP BY src_file
