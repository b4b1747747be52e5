SELECT entity_id, valid_from, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) IS NULL AS is_current,
       iso3, name, region, tier, is_sovereign
FROM (
    SELECT *, lag(struct_pack(iso3, name, region, tier, is_sovereign))
                  OVER (PARTITION BY entity_id ORDER BY fetch_time, fetch_id) AS prev
    FROM (
        SELECT f.entity_id, f.fetch_id, t.fetch_time AS valid_from, t.fetch_time, f.iso3, f.name, f.region, f.tier, f.is_sovereign
        FROM c_flat f JOIN (SELECT fetch_id, min(fetched_at) AS fetch_time FROM c_pages GROUP BY fetch_id) t USING (fetch_id)
        WHERE f.region <> 'Aggregates' AND f.entity_id IS NOT NULL AND f.entity_id <> ''
        QUALIFY row_number() OVER (PARTITION BY f.fetch_id, f.entity_id ORDER BY f.fetched_at DESC, f.page_id DESC, f.pos DESC) = 1
    )
) WHERE prev IS DISTINCT FROM struct_pack(iso3, name, region, tier, is_sovereign)
