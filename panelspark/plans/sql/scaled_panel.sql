SELECT entity_id, metric_id, period, value, value_scaled, unit FROM scaled
