SELECT CAST(row_number() OVER (ORDER BY value DESC, entity_id) AS INTEGER) AS position, entity_id, entity_label, value
FROM featured
WHERE metric_id = 'GDP.PER.CAP.CALC' AND value IS NOT NULL AND period = (SELECT max(period) FROM featured)
QUALIFY position <= 10
