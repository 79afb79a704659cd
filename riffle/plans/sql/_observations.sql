-- One copy per cell; validity; labelled observations with the label as a double.
cells AS (SELECT DISTINCT ON (cell_id) * FROM terrain_cells ORDER BY cell_id),
valid AS (
    SELECT * FROM cells
    WHERE COLUMNS('elevation|aspect|slope|horizontal_.*|vertical_.*|hillshade_.*') IS NOT NULL
      AND COLUMNS('wilderness_area_[0-9]+|soil_type_[0-9]+') IN (0, 1)
      AND list_sum([*COLUMNS('wilderness_area_[0-9]+')]) = 1
      AND list_sum([*COLUMNS('soil_type_[0-9]+')]) = 1
),
observations AS (
    SELECT * REPLACE (CAST(cover_type AS DOUBLE) AS cover_type) FROM valid WHERE cover_type BETWEEN 1 AND 7
),
rule_pred AS (
    SELECT cell_id, cover_type AS label,
           CASE WHEN elevation > 3320 THEN 7.0 WHEN elevation > 3050 THEN 1.0
                WHEN elevation > 2450 THEN 2.0 ELSE 3.0 END AS prediction
    FROM observations
),
per_class AS (
    SELECT c AS cover_type,
           (SELECT count(*) FROM rule_pred WHERE label = c) AS n_actual,
           (SELECT count(*) FROM rule_pred WHERE prediction = c) AS n_predicted,
           (SELECT count(*) FROM rule_pred WHERE label = c AND prediction = c) AS tp
    FROM (SELECT label AS c FROM rule_pred UNION SELECT prediction FROM rule_pred)
),
per_class_f1 AS (
    SELECT *,
           CASE WHEN n_predicted = 0 THEN 0.0 ELSE tp / n_predicted END AS precision,
           CASE WHEN n_actual = 0 THEN 0.0 ELSE tp / n_actual END AS recall
    FROM per_class
)
