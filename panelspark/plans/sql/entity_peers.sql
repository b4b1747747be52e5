, newest AS (
    SELECT metric_id, entity_id, arg_max(value, period) AS value FROM view GROUP BY metric_id, entity_id
), levels AS (
    SELECT metric_id, entity_id,
           (rank() OVER (PARTITION BY metric_id ORDER BY value) - 1 + count(*) OVER (PARTITION BY metric_id, value) / 2)
             / count(*) OVER (PARTITION BY metric_id) AS level
    FROM newest
), pairs AS (
    SELECT a.entity_id, b.entity_id AS peer_id, count(*) AS shared, round(avg(abs(a.level - b.level)), 6) AS distance
    FROM levels a JOIN levels b ON a.metric_id = b.metric_id AND a.entity_id <> b.entity_id
    GROUP BY a.entity_id, b.entity_id
)
SELECT entity_id, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY distance, peer_id) AS INTEGER) AS position,
       peer_id, shared, distance
FROM pairs JOIN (SELECT entity_id, count(*) AS own FROM levels GROUP BY entity_id) USING (entity_id)
WHERE 2 * shared >= own
QUALIFY position <= 10
