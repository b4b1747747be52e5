SELECT r.request_id,
       CASE WHEN len(r.entities) = 0 THEN
            (SELECT count(DISTINCT v.entity_id) FROM view v
             WHERE coalesce(list_contains(r.regions, v.region_label), false)
               AND coalesce(list_contains(r.tiers, v.tier_label), false))
            ELSE coalesce((SELECT count(DISTINCT q.entity_id) FROM req_rows q
                           WHERE q.request_id = r.request_id AND q.in_entities), 0) END AS entities,
       (SELECT count(DISTINCT metric_id) FROM view) AS metrics,
       (SELECT count(DISTINCT period) FROM view) AS periods
FROM view_requests r
