SELECT metric_id, period, CAST(row_number() OVER (PARTITION BY metric_id ORDER BY value DESC, entity_id) AS INTEGER) AS position,
       entity_id, value
FROM view v
WHERE period = (SELECT max(period) FROM view w WHERE w.metric_id = v.metric_id)
QUALIFY position <= 10
