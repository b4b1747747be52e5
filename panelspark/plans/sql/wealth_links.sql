, ranked AS (
    SELECT v.metric_id, v.period,
           rank() OVER (PARTITION BY v.metric_id, v.period ORDER BY v.value)
             + (count(*) OVER (PARTITION BY v.metric_id, v.period, v.value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY v.metric_id, v.period ORDER BY w.value)
             + (count(*) OVER (PARTITION BY v.metric_id, v.period, w.value) - 1) / 2 AS y
    FROM view v JOIN view w ON w.metric_id = 'GDP.PER.CAP.CALC' AND w.entity_id = v.entity_id AND w.period = v.period
    WHERE v.metric_id <> 'GDP.PER.CAP.CALC'
)
SELECT metric_id, period, count(*) AS entities,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS rank_corr
FROM ranked GROUP BY metric_id, period
