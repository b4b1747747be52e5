SELECT (SELECT max(change_pct) FROM (SELECT change_pct FROM pop_growth ORDER BY change_pct DESC, entity_id LIMIT 10)) AS max_change,
       (SELECT min(change_pct) FROM (SELECT change_pct FROM pop_growth ORDER BY change_pct ASC, entity_id LIMIT 10)) AS min_change
