SELECT entity_id, metric_id, period, prev_period, prev_value, (value - prev_value) / prev_value * 100 AS change_pct
FROM (
    SELECT entity_id, metric_id, period, value,
           lag(period) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS prev_period,
           lag(value) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS prev_value
    FROM view
) WHERE prev_period IS NOT NULL AND prev_value <> 0
