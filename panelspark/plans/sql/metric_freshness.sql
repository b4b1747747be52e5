SELECT m.metric_id, m.last_period, CAST((SELECT p FROM latest) - m.last_period AS INTEGER) AS lag,
       (SELECT count(DISTINCT entity_id) FROM view v WHERE v.metric_id = m.metric_id AND v.period = m.last_period) AS entities_at_last
FROM (SELECT metric_id, max(period) AS last_period FROM view GROUP BY metric_id) m
