SELECT g.period, g.region_label, g.tier_label, count(*) AS entities, sum(g.value) AS output, sum(p.value) AS population,
       sum(g.value) / nullif(sum(p.value), 0) AS output_per_head
FROM view g JOIN view p ON p.entity_id = g.entity_id AND p.period = g.period AND p.metric_id = 'SP.POP.TOTL'
WHERE g.metric_id = 'NY.GDP.MKTP.CD'
GROUP BY GROUPING SETS ((g.period, g.region_label, g.tier_label), (g.period, g.region_label), (g.period, g.tier_label), (g.period))
