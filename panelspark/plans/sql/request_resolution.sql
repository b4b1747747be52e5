SELECT r.request_id, m.metric_id, m.metric_id IS NOT NULL AS valid
FROM view_requests r
LEFT JOIN (SELECT metric_label, arg_min(metric_id, position) AS metric_id FROM mcat GROUP BY metric_label) m
  ON r.metric_label = m.metric_label
