WITH {{observations}}
SELECT cell_id, cover_type,
       list_transform([*COLUMNS('elevation|aspect|slope|horizontal_.*|vertical_.*|hillshade_.*|wilderness_area_[0-9]+|soil_type_[0-9]+')], lambda x: CAST(x AS DOUBLE)) AS features
FROM observations
