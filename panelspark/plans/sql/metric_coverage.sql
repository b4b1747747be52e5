SELECT metric_id, period, count(DISTINCT entity_id) AS entities_with_value,
       (SELECT count(*) FROM catalog) AS catalog_entities,
       count(DISTINCT entity_id) / (SELECT count(*) FROM catalog) * 100 AS coverage_pct
FROM clean GROUP BY metric_id, period
