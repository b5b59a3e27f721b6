WITH ext AS (SELECT transformer_id, min(ds) AS a, max(ds) AS b FROM clean GROUP BY transformer_id),
grid AS (SELECT transformer_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ds FROM ext)
SELECT g.transformer_id, g.ds, c.HUFL, c.HULL, c.MUFL, c.MULL, c.LUFL, c.LULL, c.OT, c.transformer_id IS NULL AS filled
FROM grid g LEFT JOIN clean c ON g.transformer_id = c.transformer_id AND g.ds = c.ds
