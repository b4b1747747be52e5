SELECT f.page_id, f.pos, f.entity_id, f.name,
       CASE WHEN f.region = 'Aggregates' THEN 'aggregate'
            WHEN f.entity_id IS NULL OR f.entity_id = '' THEN 'no_code'
            ELSE 'superseded' END AS reason
FROM c_flat f
LEFT JOIN (SELECT entity_id, page_id, pos FROM c_flat
           WHERE region <> 'Aggregates' AND entity_id IS NOT NULL AND entity_id <> ''
           QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1) k
  ON k.entity_id = f.entity_id AND k.page_id = f.page_id AND k.pos = f.pos
WHERE k.entity_id IS NULL
