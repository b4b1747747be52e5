SELECT 'region' AS facet, CAST(NULL AS VARCHAR) AS code, region_label AS value,
       CAST(row_number() OVER (ORDER BY region_label) AS INTEGER) AS position
FROM (SELECT DISTINCT region_label FROM view WHERE region_label IS NOT NULL)
UNION ALL
SELECT 'tier', NULL, tier_label, CAST(row_number() OVER (ORDER BY tier_label) AS INTEGER)
FROM (SELECT DISTINCT tier_label FROM view WHERE tier_label IS NOT NULL)
UNION ALL
SELECT DISTINCT 'entity', entity_id, entity_label, CAST(NULL AS INTEGER) FROM view
