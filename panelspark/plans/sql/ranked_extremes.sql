SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY value DESC, entity_id) AS INTEGER) AS position,
       entity_id, entity_label, value, value_scaled, unit
FROM scaled WHERE metric_id = 'SP.POP.TOTL' AND period = (SELECT p FROM latest)
  AND region_label IS NOT NULL AND tier_label IS NOT NULL
QUALIFY position <= 10
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY value ASC, entity_id) AS INTEGER),
       entity_id, entity_label, value, value_scaled, unit
FROM scaled WHERE metric_id = 'SP.POP.TOTL' AND period = (SELECT p FROM latest)
  AND region_label IS NOT NULL AND tier_label IS NOT NULL
QUALIFY row_number() OVER (ORDER BY value ASC, entity_id) <= 10
