SELECT s.entity_id, s.metric_id, CAST(y.year AS INTEGER) AS period,
       CASE WHEN y.year = s.period OR s.p1 IS NULL THEN s.value
            ELSE (s.value * (s.p1 - y.year) + s.v1 * (y.year - s.period)) / (s.p1 - s.period) END AS value,
       CASE WHEN y.year = s.period THEN 'observed' WHEN s.p1 IS NULL THEN 'carried' ELSE 'interpolated' END AS origin,
       s.period AS source_period
FROM range(2000, 2027) y(year)
JOIN (SELECT *, lead(period) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS p1,
             lead(value) OVER (PARTITION BY entity_id, metric_id ORDER BY period) AS v1
      FROM clean WHERE period BETWEEN 2000 AND 2026) s
  ON y.year >= s.period AND (s.p1 IS NULL OR y.year < s.p1)
