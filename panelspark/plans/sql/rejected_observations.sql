SELECT page_id, pos, entity_id, metric_id, period_text, value_text, reason FROM (
    SELECT o.page_id, o.pos, o.entity_id, o.metric_id, o.period_text, o.value_text,
           CASE WHEN c.entity_id IS NULL THEN 'unknown_entity'
                WHEN o.metric_id IS NULL THEN 'missing_metric'
                WHEN o.period IS NULL THEN 'bad_period'
                WHEN o.value_text IS NULL THEN 'no_value'
                WHEN o.value IS NULL THEN 'bad_value' END AS reason
    FROM obs_typed o LEFT JOIN catalog c ON o.entity_id = c.entity_id
) WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, pos, entity_id, metric_id, period_text, value_text, 'duplicate_key' FROM (
    SELECT v.*, row_number() OVER (PARTITION BY entity_id, metric_id, period ORDER BY fetched_at, page_id, pos) AS rn
    FROM valid v
) WHERE rn > 1
