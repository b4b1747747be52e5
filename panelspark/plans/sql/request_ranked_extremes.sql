SELECT request_id, 'top' AS side,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY value DESC, entity_id) AS INTEGER) AS position,
       entity_id, entity_label, value, round_even(value / u.factor * 100, 0) / 100 AS value_scaled
FROM req_rows JOIN units u USING (metric_id) WHERE period = (SELECT p FROM latest)
QUALIFY position <= 10
UNION ALL
SELECT request_id, 'bottom',
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY value ASC, entity_id) AS INTEGER),
       entity_id, entity_label, value, round_even(value / u.factor * 100, 0) / 100
FROM req_rows JOIN units u USING (metric_id) WHERE period = (SELECT p FROM latest)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY value ASC, entity_id) <= 10
