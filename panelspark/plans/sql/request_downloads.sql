, firsts AS (
    SELECT min(request_id) AS download_id
    FROM rres WHERE metric_id IS NOT NULL
    GROUP BY metric_id, period_from, period_to, list_sort(list_distinct(regions)), list_sort(list_distinct(tiers)),
             list_sort(list_distinct(entities))
)
SELECT download_id, entity_id, entity_name, entity_label, region, tier, metric_id, metric_name, period, value,
       region_label, tier_label
FROM req_rows JOIN firsts ON download_id = request_id
WHERE in_entities
