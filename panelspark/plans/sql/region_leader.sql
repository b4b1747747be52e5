SELECT region_label, entity_id, entity_label, value FROM leaders
