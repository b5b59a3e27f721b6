WITH over AS (
  SELECT c.transformer_id, c.ds, c.OT, t.oil_limit_c FROM clean c JOIN transformers t ON c.transformer_id = t.transformer_id
  WHERE t.oil_limit_c IS NOT NULL AND c.OT > t.oil_limit_c
), marked AS (
  SELECT *, CASE WHEN lag(ds) OVER (PARTITION BY transformer_id ORDER BY ds) = ds - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS brk FROM over
), runs AS (SELECT *, sum(brk) OVER (PARTITION BY transformer_id ORDER BY ds ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT transformer_id, min(ds) AS start_ds, max(ds) AS end_ds, count(*)::BIGINT AS hours, max(OT) AS peak_ot, any_value(oil_limit_c) AS oil_limit_c
FROM runs GROUP BY transformer_id, run
