SELECT entity_id, metric_id, period, count(*) AS "rows", count(DISTINCT value) AS distinct_values,
       arg_min(value, (fetched_at, page_id, pos)) AS kept_value
FROM (SELECT DISTINCT entity_id, metric_id, period, value, fetched_at, page_id, pos FROM valid)
GROUP BY entity_id, metric_id, period HAVING count(*) >= 2
