SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY change_pct DESC, entity_id) AS INTEGER) AS position,
       entity_id, entity_label, change_pct
FROM pop_growth QUALIFY position <= 10
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY change_pct ASC, entity_id) AS INTEGER),
       entity_id, entity_label, change_pct
FROM pop_growth QUALIFY row_number() OVER (ORDER BY change_pct ASC, entity_id) <= 10
