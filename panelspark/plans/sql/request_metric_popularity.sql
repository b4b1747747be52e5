SELECT CAST(requested_at AS DATE) AS day, metric_label, count(*) AS requests FROM view_requests GROUP BY 1, 2
