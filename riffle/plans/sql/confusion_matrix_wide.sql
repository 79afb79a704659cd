WITH {{observations}}
SELECT label,
       count(*) FILTER (WHERE prediction = 1) AS p1, count(*) FILTER (WHERE prediction = 2) AS p2,
       count(*) FILTER (WHERE prediction = 3) AS p3, count(*) FILTER (WHERE prediction = 4) AS p4,
       count(*) FILTER (WHERE prediction = 5) AS p5, count(*) FILTER (WHERE prediction = 6) AS p6,
       count(*) FILTER (WHERE prediction = 7) AS p7
FROM rule_pred GROUP BY label
