WITH long AS (
  SELECT transformer_id, ds, channel, v FROM (UNPIVOT (SELECT transformer_id, ds, HUFL, HULL, MUFL, MULL, LUFL, LULL, OT FROM clean)
      ON HUFL, HULL, MUFL, MULL, LUFL, LULL, OT INTO NAME channel VALUE v)
), marked AS (
  SELECT *, CASE WHEN lag(ds) OVER w = ds - INTERVAL 1 HOUR AND lag(v) OVER w = v THEN 0 ELSE 1 END AS brk
  FROM long WINDOW w AS (PARTITION BY transformer_id, channel ORDER BY ds)
), runs AS (SELECT *, sum(brk) OVER (PARTITION BY transformer_id, channel ORDER BY ds ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT transformer_id, channel, min(ds) AS start_ds, max(ds) AS end_ds, count(*)::BIGINT AS hours, any_value(v) AS value
FROM runs GROUP BY transformer_id, channel, run HAVING count(*) >= 6
