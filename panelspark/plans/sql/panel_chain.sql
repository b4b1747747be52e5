-- Reference definitions (DuckDB) of the refresh chain over the landed tables,
-- used by the tests as an independent statement of what each job returns.
-- Each block is a common table expression; query files select from them.
c_pages AS (
    SELECT DISTINCT * FROM country_pages
),
i_pages AS (
    SELECT DISTINCT p.* FROM indicator_pages p
    WHERE p.metric_id IN (SELECT metric_id FROM metric_config WHERE fetched)
),
c_arrays AS (
    SELECT page_id, fetch_id, fetched_at, CAST(json_extract(body, '$[1]') AS JSON[]) AS arr
    FROM c_pages
    WHERE CASE WHEN json_valid(body)
               THEN json_type(CAST(body AS JSON)) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
               ELSE false END
),
c_records AS (
    SELECT page_id, fetch_id, fetched_at, unnest(arr) AS rec, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos
    FROM c_arrays
),
c_flat AS (
    SELECT page_id, fetch_id, fetched_at, pos,
           rec->>'iso2Code' AS entity_id,
           rec->>'id' AS iso3,
           rec->>'name' AS name,
           coalesce(rec->'region'->>'value', '') AS region,
           coalesce(rec->'incomeLevel'->>'value', '') AS tier,
           coalesce(rec->'incomeLevel'->>'value', '') <> 'Not classified'
             AND regexp_matches(coalesce(rec->>'capitalCity', ''), '\S')
             AND regexp_matches(coalesce(rec->>'latitude', ''), '\S')
             AND regexp_matches(coalesce(rec->>'longitude', ''), '\S') AS is_sovereign
    FROM c_records
),
catalog AS (
    SELECT entity_id, iso3, name, region, tier, is_sovereign
    FROM c_flat
    WHERE region <> 'Aggregates' AND entity_id IS NOT NULL AND entity_id <> ''
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
i_arrays AS (
    SELECT page_id, fetch_id, fetched_at, CAST(json_extract(body, '$[1]') AS JSON[]) AS arr
    FROM i_pages
    WHERE CASE WHEN json_valid(body)
               THEN json_type(CAST(body AS JSON)) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
               ELSE false END
),
i_records AS (
    SELECT page_id, fetch_id, fetched_at, unnest(arr) AS rec, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos
    FROM i_arrays
),
obs AS (
    SELECT page_id, fetch_id, fetched_at, pos,
           rec->'country'->>'id' AS entity_id,
           rec->'country'->>'value' AS entity_name,
           rec->'indicator'->>'id' AS metric_id,
           rec->'indicator'->>'value' AS metric_name,
           rec->>'date' AS period_text,
           rec->>'value' AS value_text
    FROM i_records
),
obs_typed AS (
    SELECT o.*,
        CASE WHEN regexp_matches(regexp_replace(period_text, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.0*)?$')
             THEN TRY_CAST(regexp_extract(regexp_replace(period_text, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER)
        END AS period,
        CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'),
                                 '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE)
        END AS value
    FROM obs o
),
raw AS (
    SELECT o.page_id, o.pos, o.fetched_at, o.entity_id, o.entity_name, c.region, c.tier, c.is_sovereign,
           o.metric_id, o.metric_name, o.period_text AS period, o.value_text AS value
    FROM obs o JOIN catalog c ON o.entity_id = c.entity_id
),
valid AS (
    SELECT o.*, c.region, c.tier, c.is_sovereign
    FROM obs_typed o JOIN catalog c ON o.entity_id = c.entity_id
    WHERE o.metric_id IS NOT NULL AND o.period IS NOT NULL AND o.value IS NOT NULL
),
clean AS (
    SELECT v.entity_id, v.entity_name, coalesce(l.label, v.entity_name) AS entity_label, v.region, v.tier,
           v.is_sovereign, v.metric_id, v.metric_name, v.period, v.value, v.fetched_at, v.page_id, v.pos, v.fetch_id
    FROM valid v LEFT JOIN entity_labels l ON v.entity_id = l.entity_id
    QUALIFY row_number() OVER (PARTITION BY v.entity_id, v.metric_id, v.period
                               ORDER BY v.fetched_at, v.page_id, v.pos) = 1
),
attrs AS (
    SELECT entity_id, entity_name, entity_label, region, tier
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at, page_id, pos) = 1
),
derived AS (
    SELECT w.entity_id, a.entity_name, a.entity_label, a.region, a.tier,
           'GDP.PER.CAP.CALC' AS metric_id, 'GDP per capita (calc)' AS metric_name, w.period,
           CASE WHEN w.pop <> 0 THEN w.gdp / w.pop END AS value
    FROM (
        SELECT entity_id, period,
               max(CASE WHEN metric_id = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
               max(CASE WHEN metric_id = 'SP.POP.TOTL' THEN value END) AS pop
        FROM clean GROUP BY entity_id, period
    ) w LEFT JOIN attrs a USING (entity_id)
    WHERE EXISTS (SELECT 1 FROM clean WHERE metric_id = 'NY.GDP.MKTP.CD')
      AND EXISTS (SELECT 1 FROM clean WHERE metric_id = 'SP.POP.TOTL')
),
featured AS (
    SELECT entity_id, entity_name, entity_label, region, tier, metric_id, metric_name, period, value FROM clean
    UNION ALL
    SELECT entity_id, entity_name, entity_label, region, tier, metric_id, metric_name, period, value FROM derived
),
tr AS (
    SELECT DISTINCT domain, source, label FROM translations
),
view AS (
    SELECT f.*, coalesce(r.label, f.region) AS region_label, coalesce(t.label, f.tier) AS tier_label
    FROM featured f
    LEFT JOIN tr r ON r.domain = 'region' AND r.source = f.region
    LEFT JOIN tr t ON t.domain = 'tier' AND t.source = f.tier
    WHERE f.value IS NOT NULL
),
units AS (
    SELECT m.metric_id,
           coalesce(CASE WHEN NOT isnan(c.unit_factor) THEN c.unit_factor END, 1.0) AS factor,
           coalesce(c.unit_label, 'Wert') AS unit
    FROM (SELECT DISTINCT metric_id FROM view) m LEFT JOIN metric_config c USING (metric_id)
),
scaled AS (
    SELECT v.*, round_even(v.value / u.factor * 100, 0) / 100 AS value_scaled, u.unit
    FROM view v JOIN units u USING (metric_id)
),
latest AS (
    SELECT max(period) AS p FROM view
),
pop_growth AS (
    SELECT s.entity_id, lab.entity_label, b.lo AS first_period, b.hi AS last_period,
           s.value AS v_start, e.value AS v_end,
           round_even((e.value - s.value) / s.value * 100 * 100, 0) / 100 AS change_pct
    FROM (SELECT min(period) AS lo, max(period) AS hi FROM clean WHERE metric_id = 'SP.POP.TOTL') b
    JOIN clean s ON s.metric_id = 'SP.POP.TOTL' AND s.period = b.lo
    JOIN clean e ON e.metric_id = 'SP.POP.TOTL' AND e.period = b.hi AND e.entity_id = s.entity_id
    JOIN (SELECT entity_id, entity_label FROM clean WHERE metric_id = 'SP.POP.TOTL'
          QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at, page_id, pos) = 1) lab
      ON lab.entity_id = s.entity_id
    WHERE s.value <> 0
),
mcat AS (
    SELECT CAST(row_number() OVER (ORDER BY m.metric_name, m.metric_id) AS INTEGER) AS position,
           m.metric_id, m.metric_name, coalesce(t.label, m.metric_name) AS metric_label
    FROM (SELECT DISTINCT metric_id, metric_name FROM view) m
    LEFT JOIN tr t ON t.domain = 'metric' AND t.source = m.metric_id
),
leaders AS (
    SELECT region_label, entity_id, entity_label, value
    FROM view
    WHERE metric_id = 'SP.POP.TOTL' AND period = (SELECT p FROM latest)
    QUALIFY row_number() OVER (PARTITION BY region_label ORDER BY value DESC, entity_id) = 1
),
rres AS (
    SELECT r.*, m.metric_id
    FROM view_requests r
    LEFT JOIN (SELECT metric_label, arg_min(metric_id, position) AS metric_id FROM mcat GROUP BY metric_label) m
      ON r.metric_label = m.metric_label
),
req_rows AS (
    SELECT rr.request_id, rr.entities, v.*,
           len(rr.entities) = 0 OR coalesce(list_contains(rr.entities, v.entity_label), false) AS in_entities
    FROM rres rr
    JOIN view v ON v.metric_id = rr.metric_id AND v.period BETWEEN rr.period_from AND rr.period_to
     AND coalesce(list_contains(rr.regions, v.region_label), false)
     AND coalesce(list_contains(rr.tiers, v.tier_label), false)
),
tuples AS (
    SELECT entity_id, entity_label, region, tier, metric_id, metric_name, period, value,
           0 AS d, fetched_at, page_id, pos FROM clean
    UNION ALL
    SELECT entity_id, entity_label, region, tier, metric_id, metric_name, period, value,
           1, NULL, NULL, NULL FROM derived
),
star_e AS (
    SELECT CAST(row_number() OVER (ORDER BY d, fetched_at, page_id, pos, entity_id) AS BIGINT) AS entity_key,
           entity_id, CAST(NULL AS VARCHAR) AS iso3, entity_label AS name, region, tier
    FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, entity_label, region, tier
                                       ORDER BY d, fetched_at, page_id, pos) AS rn FROM tuples)
    WHERE rn = 1
),
star_m AS (
    SELECT CAST(row_number() OVER (ORDER BY d, fetched_at, page_id, pos, metric_id) AS BIGINT) AS metric_key,
           metric_id, metric_name AS name
    FROM (SELECT *, row_number() OVER (PARTITION BY metric_id, metric_name
                                       ORDER BY d, fetched_at, page_id, pos) AS rn FROM tuples)
    WHERE rn = 1
),
star_f AS (
    SELECT e.entity_key, m.metric_key, t.period, t.value
    FROM tuples t
    JOIN star_e e ON e.entity_id IS NOT DISTINCT FROM t.entity_id AND e.name IS NOT DISTINCT FROM t.entity_label
     AND e.region IS NOT DISTINCT FROM t.region AND e.tier IS NOT DISTINCT FROM t.tier
    JOIN star_m m ON m.metric_id IS NOT DISTINCT FROM t.metric_id AND m.name IS NOT DISTINCT FROM t.metric_name
),
pop_sel AS (
    SELECT * FROM scaled WHERE metric_id = 'SP.POP.TOTL' AND region_label IS NOT NULL AND tier_label IS NOT NULL
),
pop_changes AS (
    SELECT entity_id, entity_label, period, prev_period, (value - prev_value) / prev_value * 100 AS change_pct
    FROM (SELECT entity_id, entity_label, period, value,
                 lag(period) OVER (PARTITION BY entity_id ORDER BY period) AS prev_period,
                 lag(value) OVER (PARTITION BY entity_id ORDER BY period) AS prev_value
          FROM pop_sel)
    WHERE prev_period IS NOT NULL AND prev_value <> 0
)
