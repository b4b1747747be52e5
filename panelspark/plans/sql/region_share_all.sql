SELECT metric_id, period, region_label, (tc / 100.0) / (gc / 100.0) * 100 AS share_pct
FROM (
    SELECT metric_id, period, region_label, tc, sum(tc) OVER (PARTITION BY metric_id, period) AS gc
    FROM (SELECT metric_id, period, region_label, sum(CAST(round_even(value_scaled * 100, 0) AS BIGINT)) AS tc
          FROM scaled GROUP BY metric_id, period, region_label)
) WHERE gc > 0
