SELECT entity_id, entity_label, period, prev_period, change_pct FROM pop_changes
WHERE entity_id IN (
    SELECT entity_id FROM pop_changes WHERE period = (SELECT max(period) FROM pop_changes)
    ORDER BY change_pct DESC, entity_id LIMIT 10
)
