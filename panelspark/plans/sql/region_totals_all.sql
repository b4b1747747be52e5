SELECT metric_id, period, region_label, count(*) AS "rows",
       CAST(sum(CAST(round_even(value_scaled * 100, 0) AS BIGINT)) AS DOUBLE) / 100 AS total
FROM scaled GROUP BY metric_id, period, region_label
