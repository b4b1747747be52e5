SELECT CAST(row_number() OVER (ORDER BY delta DESC, entity_id) AS INTEGER) AS position, entity_id, entity_label,
       v_start, v_end, delta,
       round_even(v_start / (SELECT factor FROM units WHERE metric_id = 'SP.POP.TOTL') * 100, 0) / 100 AS v_start_scaled,
       round_even(v_end / (SELECT factor FROM units WHERE metric_id = 'SP.POP.TOTL') * 100, 0) / 100 AS v_end_scaled
FROM (
    SELECT entity_id, min(entity_label) AS entity_label,
           max(CASE WHEN period = (SELECT min(period) FROM pop_sel) THEN value END) AS v_start,
           max(CASE WHEN period = (SELECT max(period) FROM pop_sel) THEN value END) AS v_end,
           max(CASE WHEN period = (SELECT max(period) FROM pop_sel) THEN value END)
             - max(CASE WHEN period = (SELECT min(period) FROM pop_sel) THEN value END) AS delta
    FROM pop_sel GROUP BY entity_id
) WHERE v_start IS NOT NULL AND v_end IS NOT NULL
QUALIFY position <= 10
