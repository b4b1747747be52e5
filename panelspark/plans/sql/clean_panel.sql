SELECT entity_id, entity_name, entity_label, region, tier, is_sovereign, metric_id, metric_name, period, value,
       fetched_at, page_id, pos
FROM clean
