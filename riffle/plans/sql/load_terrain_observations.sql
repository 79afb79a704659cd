WITH {{observations}}
SELECT * FROM observations
