SELECT metric_id, period, CAST(row_number() OVER (PARTITION BY metric_id ORDER BY change_pct DESC, entity_id) AS INTEGER) AS position,
       entity_id, change_pct
FROM (
    SELECT entity_id, metric_id, period, (value - prev_value) / prev_value * 100 AS change_pct,
           max(period) OVER (PARTITION BY metric_id) AS last_p
    FROM (SELECT entity_id, metric_id, period, value,
                 lag(period) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS prev_period,
                 lag(value) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS prev_value
          FROM view)
    WHERE prev_period IS NOT NULL AND prev_value <> 0
) WHERE period = last_p
QUALIFY position <= 10
