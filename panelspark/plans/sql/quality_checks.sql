SELECT "check", violations = 0 AS passed, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'no_missing_country' AS "check", count(*) FILTER (WHERE entity_id IS NULL) AS violations FROM featured
    UNION ALL
    SELECT 'year_in_range', count(*) FILTER (WHERE period IS NULL OR period NOT BETWEEN 2000 AND 2026) FROM featured
    UNION ALL
    SELECT 'values_non_negative', count(*) FILTER (WHERE value IS NULL OR value < 0) FROM featured
    UNION ALL
    SELECT 'no_duplicates',
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT entity_id, metric_id, period FROM featured))
    FROM featured
)
