, arrivals AS (
    SELECT v.entity_id, v.metric_id, v.period, v.value, v.fetched_at, v.page_id, v.pos, p.landed_at
    FROM valid v JOIN (SELECT DISTINCT page_id, landed_at FROM i_pages) p USING (page_id)
), moments AS (
    SELECT m.entity_id, m.metric_id, m.period, m.landed_at,
           arg_max(a.value, {'f': a.fetched_at, 'p': a.page_id, 'n': a.pos}) AS value
    FROM (SELECT DISTINCT entity_id, metric_id, period, landed_at FROM arrivals) m
    JOIN arrivals a ON a.entity_id = m.entity_id AND a.metric_id = m.metric_id AND a.period = m.period
                   AND a.landed_at <= m.landed_at
    GROUP BY ALL
), versions AS (
    SELECT * FROM moments
    QUALIFY lag(value) OVER (PARTITION BY entity_id, metric_id, period ORDER BY landed_at) IS DISTINCT FROM value
)
SELECT entity_id, metric_id, period, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       lead(landed_at) OVER w IS NULL AS is_current, value
FROM versions WINDOW w AS (PARTITION BY entity_id, metric_id, period ORDER BY landed_at)
