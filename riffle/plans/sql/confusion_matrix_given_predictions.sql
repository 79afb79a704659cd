WITH {{observations}}
SELECT label, prediction, count(*) AS n FROM rule_pred GROUP BY label, prediction
