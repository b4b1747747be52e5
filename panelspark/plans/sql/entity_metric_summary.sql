SELECT entity_id, metric_id, min(period) AS first_period, max(period) AS last_period, count(*) AS periods,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap, arg_max(value, period) AS latest_value
FROM (
    SELECT entity_id, metric_id, period, value,
           period - lag(period) OVER (PARTITION BY entity_id, metric_id ORDER BY period) - 1 AS gap
    FROM view
) GROUP BY entity_id, metric_id
