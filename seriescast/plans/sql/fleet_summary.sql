WITH per_tx AS (SELECT transformer_id, count(*) AS rows, min(ds) AS a, max(ds) AS b FROM clean GROUP BY transformer_id),
tx AS (
  SELECT CASE WHEN t.substation_id IN (SELECT substation_id FROM substations) THEN t.substation_id END AS sid, p.rows, p.a, p.b
  FROM transformers t LEFT JOIN per_tx p ON t.transformer_id = p.transformer_id
), agg AS (
  SELECT sid, count(*) AS transformers, count(*) FILTER (WHERE rows > 0) AS reporting, sum(rows) AS readings, min(a) AS first_ds, max(b) AS last_ds
  FROM tx GROUP BY sid
), groups AS (
  SELECT substation_id, upper(left(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), 1)) || substr(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), 2) AS region
  FROM substations
  UNION ALL SELECT NULL, NULL
)
SELECT g.substation_id, g.region, coalesce(a.transformers, 0)::BIGINT AS transformers, coalesce(a.reporting, 0)::BIGINT AS reporting,
       coalesce(a.readings, 0)::BIGINT AS readings, a.first_ds, a.last_ds
FROM groups g LEFT JOIN agg a ON g.substation_id IS NOT DISTINCT FROM a.sid
