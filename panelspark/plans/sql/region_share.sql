SELECT CAST(row_number() OVER (ORDER BY coalesce(share_pct, 0) DESC, region_label) AS INTEGER) AS position,
       region_label, total, share_pct,
       CASE WHEN share_pct IS NOT NULL THEN printf('%.2f', round_even(share_pct * 100, 0) / 100) || '%'
            ELSE 'Keine Daten verfuegbar' END AS display,
       coalesce(share_pct, 0.0) AS bar_value, share_pct IS NOT NULL AS has_data, leader_label
FROM (
    SELECT l.region_label, t.tc / 100.0 AS total,
           (t.tc / 100.0) / (sum(t.tc) OVER () / 100.0) * 100 AS share_pct,
           sum(t.tc) OVER () AS gc, ld.entity_label AS leader_label
    FROM (SELECT DISTINCT region_label FROM view WHERE region_label IS NOT NULL) l
    LEFT JOIN (SELECT region_label, sum(CAST(round_even(value_scaled * 100, 0) AS BIGINT)) AS tc
               FROM pop_sel WHERE period = (SELECT p FROM latest) GROUP BY region_label) t USING (region_label)
    LEFT JOIN leaders ld USING (region_label)
) WHERE gc > 0
