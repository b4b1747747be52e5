SELECT v.entity_id, v.entity_name, coalesce(l.label, v.entity_name) AS entity_label, v.region, v.tier,
       v.is_sovereign, v.metric_id, v.metric_name, v.period, v.value, v.fetched_at, v.page_id, v.pos
FROM valid v LEFT JOIN entity_labels l ON v.entity_id = l.entity_id
QUALIFY row_number() OVER (PARTITION BY v.entity_id, v.metric_id, v.period
                           ORDER BY v.fetched_at DESC, v.page_id DESC, v.pos DESC) = 1
