SELECT period, region_label, n AS "rows", tc / 100.0 AS total, (tc / 100.0) / (gc / 100.0) * 100 AS share_pct
FROM (
    SELECT period, region_label, n, tc, sum(tc) OVER (PARTITION BY period) AS gc
    FROM (SELECT period, region_label, count(*) AS n,
                 sum(CAST(round_even(value_scaled * 100, 0) AS BIGINT)) AS tc
          FROM pop_sel GROUP BY period, region_label)
) WHERE gc > 0
