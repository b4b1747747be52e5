SELECT metric_id, min(period) AS first_period, max(period) AS last_period FROM view GROUP BY metric_id
UNION ALL
SELECT NULL, min(period), max(period) FROM view
