, asked AS (
    SELECT metric_id, fetch_id, fetched_at, page, ok,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$[0].pages') AS INTEGER) END AS pages,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$[0].per_page') AS INTEGER) END AS size
    FROM (SELECT *, CASE WHEN json_valid(body)
                         THEN json_type(CAST(body AS JSON)) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
                         ELSE false END AS ok
          FROM (SELECT DISTINCT * FROM indicator_pages WHERE date_range = '2000:2026'))
), newest AS (
    SELECT metric_id, fetch_id, min(fetched_at) AS first_at, max(pages) AS pages, max(size) AS size
    FROM asked GROUP BY metric_id, fetch_id
    QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY first_at DESC, fetch_id DESC) = 1
), wanted AS (
    SELECT metric_id, fetch_id, CASE WHEN pages IS NULL THEN 20000 ELSE coalesce(size, 20000) END AS per_page,
           CAST(unnest(CASE WHEN pages IS NULL THEN [1] ELSE range(1, pages + 1) END) AS INTEGER) AS page
    FROM metric_config LEFT JOIN newest USING (metric_id) WHERE fetched
)
SELECT w.metric_id, w.page, w.per_page,
       CASE WHEN bool_or(a.ok) THEN 'landed' WHEN count(a.page) > 0 THEN 'malformed' ELSE 'missing' END AS state
FROM wanted w LEFT JOIN asked a USING (metric_id, fetch_id, page)
GROUP BY w.metric_id, w.page, w.per_page
