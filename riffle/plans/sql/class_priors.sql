WITH {{observations}}
SELECT cover_type, count(*) AS n, count(*) / (SELECT count(*) FROM observations) AS prior
FROM observations GROUP BY cover_type
