SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY coalesce(share_pct, 0) DESC, region_label) AS INTEGER) AS position,
       region_label, total, share_pct,
       CASE WHEN share_pct IS NOT NULL THEN printf('%.2f', round_even(share_pct * 100, 0) / 100) || '%'
            ELSE 'Keine Daten verfuegbar' END AS display,
       coalesce(share_pct, 0.0) AS bar_value, share_pct IS NOT NULL AS has_data, leader_label
FROM (
    SELECT l.request_id, l.region_label, t.tc / 100.0 AS total,
           (t.tc / 100.0) / (sum(t.tc) OVER (PARTITION BY l.request_id) / 100.0) * 100 AS share_pct,
           sum(t.tc) OVER (PARTITION BY l.request_id) AS gc, ld.entity_label AS leader_label
    FROM (SELECT DISTINCT request_id, unnest(regions) AS region_label FROM rres WHERE metric_id IS NOT NULL) l
    LEFT JOIN (SELECT q.request_id, q.region_label,
                      sum(CAST(round_even(q.value / u.factor * 100, 0) AS BIGINT)) AS tc
               FROM req_rows q JOIN units u USING (metric_id)
               WHERE q.in_entities AND q.period = (SELECT p FROM latest)
               GROUP BY q.request_id, q.region_label) t
      ON t.request_id = l.request_id AND t.region_label = l.region_label
    LEFT JOIN leaders ld ON ld.region_label = l.region_label
    WHERE l.region_label IS NOT NULL
) WHERE gc > 0
