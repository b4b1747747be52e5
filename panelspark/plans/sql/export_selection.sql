SELECT entity_id, entity_name, entity_label, region, tier, metric_id, metric_name, period, value, region_label, tier_label
FROM view WHERE metric_id = 'SP.POP.TOTL' AND region_label IS NOT NULL AND tier_label IS NOT NULL
