, near AS (
    SELECT c.*, lag(period) OVER w AS p0, lead(period) OVER w AS p1, lag(value) OVER w AS v0, lead(value) OVER w AS v1
    FROM clean c WINDOW w AS (PARTITION BY entity_id, metric_id ORDER BY period)
), deviations AS (
    SELECT *, CASE WHEN abs(value - expected) < 1e-9 * abs(value) THEN 0 ELSE abs(value - expected) END AS deviation
    FROM (SELECT *, (v0 * (p1 - period) + v1 * (period - p0)) / (p1 - p0) AS expected FROM near)
), typicals AS (
    SELECT entity_id, metric_id, median(deviation) AS typical FROM deviations GROUP BY ALL
)
SELECT d.entity_id, d.metric_id, d.period, d.value, d.expected, d.deviation, t.typical
FROM deviations d JOIN typicals t USING (entity_id, metric_id)
WHERE t.typical > 0 AND d.deviation > 20 * t.typical
  AND NOT EXISTS (SELECT 1 FROM deviations n WHERE n.entity_id = d.entity_id AND n.metric_id = d.metric_id
                  AND n.period IN (d.p0, d.p1) AND n.deviation >= d.deviation)
