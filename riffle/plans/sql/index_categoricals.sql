WITH {{observations}},
decoded AS (
    SELECT elevation, aspect, slope, horizontal_distance_to_hydrology, vertical_distance_to_hydrology,
           horizontal_distance_to_roadways, hillshade_9am, hillshade_noon, hillshade_3pm,
           horizontal_distance_to_fire_points,
           list_position(list_transform([*COLUMNS('wilderness_area_[0-9]+')], lambda x: x = 1), true) - 1 AS wilderness,
           list_position(list_transform([*COLUMNS('soil_type_[0-9]+')], lambda x: x = 1), true) - 1 AS soil
    FROM observations
),
names AS (
    SELECT * FROM (VALUES
        ('elevation', 0), ('aspect', 1), ('slope', 2), ('horizontal_distance_to_hydrology', 3),
        ('vertical_distance_to_hydrology', 4), ('horizontal_distance_to_roadways', 5), ('hillshade_9am', 6),
        ('hillshade_noon', 7), ('hillshade_3pm', 8), ('horizontal_distance_to_fire_points', 9),
        ('wilderness', 10), ('soil', 11)) t(feature, position)
),
long AS (
    SELECT DISTINCT feature, CAST(value AS DOUBLE) AS value
    FROM (UNPIVOT decoded ON COLUMNS(*) INTO NAME feature VALUE value)
),
categorical AS (
    SELECT feature, count(*) AS n_values FROM long GROUP BY feature HAVING count(*) <= 40
)
SELECT l.feature, CAST(n.position AS INTEGER) AS position, l.value,
       CAST(CASE WHEN l.value = 0 THEN 0
                 ELSE row_number() OVER (PARTITION BY l.feature, l.value = 0 ORDER BY l.value) - 1
                      + CASE WHEN EXISTS (SELECT 1 FROM long z WHERE z.feature = l.feature AND z.value = 0) THEN 1 ELSE 0 END
            END AS INTEGER) AS category_index,
       CAST(c.n_values AS INTEGER) AS n_values
FROM long l JOIN categorical c USING (feature) JOIN names n USING (feature)
