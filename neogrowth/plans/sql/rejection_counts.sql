SELECT r.source_table, r.rule, CAST(count(a.rule) AS BIGINT) AS failed
FROM all_rules r LEFT JOIN validation_audit a ON a.rule = r.rule
GROUP BY 1, 2
