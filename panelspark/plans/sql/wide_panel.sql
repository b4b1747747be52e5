SELECT entity_id, period,
       max(CASE WHEN metric_id = 'SP.POP.TOTL' THEN value END) AS pop,
       max(CASE WHEN metric_id = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
       max(CASE WHEN metric_id = 'SL.UEM.TOTL.ZS' THEN value END) AS uem
FROM clean GROUP BY entity_id, period
