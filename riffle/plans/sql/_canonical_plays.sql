-- Shared definitions: valid alias lines, the latest target per bad id, valid play lines,
-- canonical plays (artist replaced once by its alias target) and the latest artist names.
alias_valid AS (
    SELECT line_id,
           TRY_CAST(split_part(value, chr(9), 1) AS INTEGER) AS bad_id,
           TRY_CAST(split_part(value, chr(9), 2) AS INTEGER) AS good_id
    FROM alias_lines
    WHERE regexp_full_match(value, '[+-]?[0-9]+\t[+-]?[0-9]+\t*')
),
alias_map AS (
    SELECT bad_id, arg_max(good_id, line_id) AS good_id, max(line_id) AS line_id, count(*) AS n_lines
    FROM alias_valid
    WHERE bad_id IS NOT NULL AND good_id IS NOT NULL
    GROUP BY bad_id
),
play_valid AS (
    SELECT line_id, src_file, value,
           TRY_CAST(split_part(value, ' ', 1) AS INTEGER) AS user_id,
           TRY_CAST(split_part(value, ' ', 2) AS INTEGER) AS artist_id,
           TRY_CAST(split_part(value, ' ', 3) AS INTEGER) AS play_count
    FROM play_lines
    WHERE regexp_full_match(value, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *')
),
plays AS (
    SELECT p.line_id, p.user_id, coalesce(a.good_id, p.artist_id) AS artist_id, p.play_count
    FROM play_valid p LEFT JOIN alias_map a ON p.artist_id = a.bad_id
    WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
),
name_valid AS (
    SELECT line_id,
           TRY_CAST(split_part(value, chr(9), 1) AS INTEGER) AS artist_id,
           regexp_replace(substr(value, strpos(value, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM artist_lines
    WHERE strpos(value, chr(9)) > 0 AND regexp_full_match(split_part(value, chr(9), 1), '[+-]?[0-9]+')
),
names AS (
    SELECT artist_id, arg_max(name, line_id) AS name
    FROM name_valid WHERE artist_id IS NOT NULL
    GROUP BY artist_id
)
