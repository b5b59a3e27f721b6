WITH pairs AS (
  SELECT a.channel AS a, b.channel AS b, a.i AS ia, b.i AS ib
  FROM (VALUES ('HUFL', 1), ('HULL', 2), ('MUFL', 3), ('MULL', 4), ('LUFL', 5), ('LULL', 6), ('OT', 7)) a(channel, i),
       (VALUES ('HUFL', 1), ('HULL', 2), ('MUFL', 3), ('MULL', 4), ('LUFL', 5), ('LULL', 6), ('OT', 7)) b(channel, i)
  WHERE a.i < b.i
), v AS (
  SELECT c.transformer_id, p.a, p.b,
    [c.HUFL, c.HULL, c.MUFL, c.MULL, c.LUFL, c.LULL, c.OT][p.ia] AS x,
    [c.HUFL, c.HULL, c.MUFL, c.MULL, c.LUFL, c.LULL, c.OT][p.ib] AS y
  FROM clean c, pairs p
), m AS (
  SELECT transformer_id, a, b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         covar_samp(x, y) AS cov,
         var_samp(x) FILTER (WHERE y IS NOT NULL) AS vx, var_samp(y) FILTER (WHERE x IS NOT NULL) AS vy
  FROM v GROUP BY ALL
)
SELECT transformer_id, a, b, n::BIGINT AS n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS correlation
FROM m
