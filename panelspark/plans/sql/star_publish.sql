, audit AS (
    SELECT (SELECT count(*) = count(DISTINCT entity_id) FROM star_e) AND (SELECT count(*) = count(DISTINCT metric_id) FROM star_m)
       AND (SELECT count(*) FROM star_f) = (SELECT count(*) FROM (SELECT DISTINCT entity_key, metric_key, period FROM star_f))
           AS published
)
SELECT t.table_name, t.row_count, a.published FROM audit a, (
    SELECT 'countries' AS table_name, count(*) AS row_count FROM star_e
    UNION ALL SELECT 'indicators', count(*) FROM star_m
    UNION ALL SELECT 'facts', count(*) FROM star_f
) t
