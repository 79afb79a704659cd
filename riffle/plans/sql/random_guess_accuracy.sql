WITH {{observations}},
train AS (SELECT cover_type, count(*) AS n FROM observations WHERE cell_id % 10 <> 0 GROUP BY cover_type),
test AS (SELECT cover_type, count(*) AS n FROM observations WHERE cell_id % 10 = 0 GROUP BY cover_type),
p AS (SELECT cover_type, n / sum(n) OVER () AS p FROM train),
q AS (SELECT cover_type, n / sum(n) OVER () AS q FROM test),
majority AS (SELECT cover_type FROM p ORDER BY p DESC, cover_type LIMIT 1)
SELECT coalesce((SELECT sum(p * q) FROM p JOIN q USING (cover_type)), 0.0) AS random_guess,
       (SELECT cover_type FROM majority) AS majority_class,
       coalesce((SELECT q FROM q WHERE cover_type = (SELECT cover_type FROM majority)), 0.0) AS majority_accuracy,
       (SELECT sum(n) FROM train)::BIGINT AS n_train,
       (SELECT sum(n) FROM test)::BIGINT AS n_test
