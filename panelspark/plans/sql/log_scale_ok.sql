SELECT count(*) FILTER (WHERE value <= 0) = 0 AS ok, count(*) FILTER (WHERE value <= 0) AS nonpositive
FROM view
WHERE metric_id = 'SP.POP.TOTL' AND region_label IS NOT NULL AND tier_label IS NOT NULL
