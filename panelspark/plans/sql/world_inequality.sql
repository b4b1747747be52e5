, spread AS (
    SELECT v.metric_id, v.period, v.entity_id, v.region_label, v.value AS v, p.value AS p
    FROM view v JOIN metric_config c USING (metric_id)
    JOIN view p ON p.metric_id = 'SP.POP.TOTL' AND p.entity_id = v.entity_id AND p.period = v.period AND p.value > 0
    WHERE c.fetched AND c.kind IN ('count', 'money') AND v.metric_id <> 'SP.POP.TOTL' AND v.value >= 0
), world AS (
    SELECT metric_id, period, count(*) AS entities, sum(v) AS tv, sum(p) AS tp
    FROM spread GROUP BY metric_id, period HAVING sum(v) > 0
), pairs AS (
    SELECT a.metric_id, a.period, sum(abs(a.v * b.p - b.v * a.p)) AS gaps
    FROM spread a JOIN spread b USING (metric_id, period) GROUP BY a.metric_id, a.period
), single AS (
    SELECT metric_id, period, sum(CASE WHEN v > 0 THEN v / tv * ln((v / tv) / (p / tp)) ELSE 0 END) AS theil
    FROM spread JOIN world USING (metric_id, period) GROUP BY metric_id, period
), regions AS (
    SELECT metric_id, period, sum(CASE WHEN v > 0 THEN v / tv * ln((v / tv) / (p / tp)) ELSE 0 END) AS between_regions
    FROM (SELECT metric_id, period, region_label, sum(v) AS v, sum(p) AS p FROM spread GROUP BY ALL)
    JOIN world USING (metric_id, period) GROUP BY metric_id, period
)
SELECT metric_id, period, entities, round(gaps / (2 * tp * tv), 9) AS gini, round(theil, 9) AS theil,
       round(between_regions, 9) AS between
FROM world JOIN pairs USING (metric_id, period) JOIN single USING (metric_id, period) JOIN regions USING (metric_id, period)
