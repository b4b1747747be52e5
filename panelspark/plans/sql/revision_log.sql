SELECT entity_id, metric_id, period, count(DISTINCT fetch_id) AS fetches,
       arg_min(value, (fetched_at, page_id, pos)) AS first_value,
       arg_max(value, (fetched_at, page_id, pos)) AS last_value,
       arg_min(value, (fetched_at, page_id, pos)) <> arg_max(value, (fetched_at, page_id, pos)) AS changed
FROM valid GROUP BY entity_id, metric_id, period HAVING count(DISTINCT fetch_id) >= 2
