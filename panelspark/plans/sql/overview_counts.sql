SELECT count(DISTINCT entity_id) FILTER (WHERE region_label IS NOT NULL AND tier_label IS NOT NULL) AS entities,
       count(DISTINCT metric_id) AS metrics, count(DISTINCT period) AS periods
FROM view
