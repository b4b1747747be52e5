SELECT source, page_id, fetch_id, metric_id, fetched_at, reason FROM (
    SELECT source, page_id, fetch_id, metric_id, fetched_at,
           CASE WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_extract(body, '$[1]') IS NULL OR json_type(CAST(body AS JSON)) <> 'ARRAY' THEN 'not_paged'
                WHEN json_type(json_extract(body, '$[1]')) <> 'ARRAY' THEN 'no_records'
           END AS reason
    FROM (SELECT DISTINCT 'country' AS source, page_id, fetch_id, CAST(NULL AS VARCHAR) AS metric_id, fetched_at, body FROM country_pages
          UNION ALL
          SELECT DISTINCT 'indicator', page_id, fetch_id, metric_id, fetched_at, body FROM indicator_pages)
) WHERE reason IS NOT NULL
