SELECT e.entity_id, e.name, e.region, e.tier, m.metric_id, m.name AS metric_name, f.period, f.value
FROM star_f f JOIN star_e e USING (entity_key) JOIN star_m m USING (metric_key)
