SELECT CAST(row_number() OVER (ORDER BY s.period, s.entity_label NULLS FIRST, s.entity_id) AS INTEGER) AS "Nr",
       s.entity_label AS "Land", m.metric_label AS "Indikator", s.period AS "Jahr", s.value_scaled AS "Wert",
       s.unit AS "Einheit", s.region_label AS "Region", s.tier_label AS "Einkommensgruppe"
FROM pop_sel s LEFT JOIN mcat m ON m.metric_id = s.metric_id AND m.metric_name = s.metric_name
