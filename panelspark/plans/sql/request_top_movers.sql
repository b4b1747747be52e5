SELECT c.request_id, c.entity_id, c.period, c.prev_period, c.change_pct
FROM (
    SELECT request_id, entity_id, period, prev_period, (value - prev_value) / prev_value * 100 AS change_pct
    FROM (SELECT request_id, entity_id, period, value,
                 lag(period) OVER (PARTITION BY request_id, entity_id ORDER BY period) AS prev_period,
                 lag(value) OVER (PARTITION BY request_id, entity_id ORDER BY period) AS prev_value
          FROM req_rows WHERE in_entities)
    WHERE prev_period IS NOT NULL AND prev_value <> 0
) c
SEMI JOIN (
    SELECT request_id, entity_id FROM (
        SELECT request_id, entity_id, period, change_pct, max(period) OVER (PARTITION BY request_id) AS last_p
        FROM (
            SELECT request_id, entity_id, period, (value - prev_value) / prev_value * 100 AS change_pct
            FROM (SELECT request_id, entity_id, period, value,
                         lag(period) OVER (PARTITION BY request_id, entity_id ORDER BY period) AS prev_period,
                         lag(value) OVER (PARTITION BY request_id, entity_id ORDER BY period) AS prev_value
                  FROM req_rows WHERE in_entities)
            WHERE prev_period IS NOT NULL AND prev_value <> 0
        )
    ) WHERE period = last_p
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY change_pct DESC, entity_id) <= 10
) t ON t.request_id = c.request_id AND t.entity_id = c.entity_id
