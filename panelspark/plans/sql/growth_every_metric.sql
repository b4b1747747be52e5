SELECT s.metric_id, s.entity_id, b.lo AS first_period, b.hi AS last_period, s.value AS v_start, e.value AS v_end,
       round_even((e.value - s.value) / s.value * 100 * 100, 0) / 100 AS change_pct
FROM (SELECT metric_id, min(period) AS lo, max(period) AS hi FROM view GROUP BY metric_id) b
JOIN view s ON s.metric_id = b.metric_id AND s.period = b.lo
JOIN view e ON e.metric_id = b.metric_id AND e.period = b.hi AND e.entity_id = s.entity_id
WHERE s.value <> 0
