SELECT nullif(entity_id, '') AS entity_id, nullif(entity_name, '') AS entity_name, nullif(entity_label, '') AS entity_label,
       nullif(region, '') AS region, nullif(tier, '') AS tier, nullif(metric_id, '') AS metric_id,
       nullif(metric_name, '') AS metric_name, period, value
FROM featured
