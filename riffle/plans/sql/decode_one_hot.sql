SELECT cell_id, elevation, aspect, slope, horizontal_distance_to_hydrology, vertical_distance_to_hydrology,
       horizontal_distance_to_roadways, hillshade_9am, hillshade_noon, hillshade_3pm,
       horizontal_distance_to_fire_points,
       CAST(coalesce(list_position(list_transform([*COLUMNS('wilderness_area_[0-9]+')], lambda x: coalesce(x = 1, false)), true), 0) - 1 AS DOUBLE) AS wilderness,
       CAST(coalesce(list_position(list_transform([*COLUMNS('soil_type_[0-9]+')], lambda x: coalesce(x = 1, false)), true), 0) - 1 AS DOUBLE) AS soil,
       CAST(cover_type AS DOUBLE) AS cover_type
FROM terrain_cells
