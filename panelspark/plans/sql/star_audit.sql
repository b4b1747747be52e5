SELECT "check", violations = 0 AS passed, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'entities_unique' AS "check", (SELECT count(*) - count(DISTINCT entity_id) FROM star_e) AS violations
    UNION ALL SELECT 'metrics_unique', (SELECT count(*) - count(DISTINCT metric_id) FROM star_m)
    UNION ALL SELECT 'facts_unique', (SELECT count(*) FROM star_f)
                                     - (SELECT count(*) FROM (SELECT DISTINCT entity_key, metric_key, period FROM star_f))
    UNION ALL SELECT 'facts_entity_fk', (SELECT count(*) FROM star_f WHERE entity_key NOT IN (SELECT entity_key FROM star_e))
    UNION ALL SELECT 'facts_metric_fk', (SELECT count(*) FROM star_f WHERE metric_key NOT IN (SELECT metric_key FROM star_m))
)
