WITH f AS (
  SELECT transformer_id, upper(regexp_replace(measure, '^\s+|\s+$', '', 'g')) AS measure, ds, yhat, yhat_lower, yhat_upper, issued_at, run_id
  FROM load_forecasts WHERE yhat IS NOT NULL
), w AS (
  SELECT transformer_id, measure, ds, arg_max((yhat, yhat_lower, yhat_upper), (issued_at, run_id, yhat, yhat_lower, yhat_upper)) AS win
  FROM f WHERE measure IN ('HUFL', 'HULL', 'LUFL', 'LULL') GROUP BY ALL
), a AS (
  SELECT transformer_id, ds, channel AS measure, v AS actual
  FROM (UNPIVOT (SELECT transformer_id, ds, HUFL, HULL, LUFL, LULL FROM clean) ON HUFL, HULL, LUFL, LULL INTO NAME channel VALUE v)
), p AS (
  SELECT w.transformer_id, w.measure, w.win[1] AS yhat, w.win[2] AS lo, w.win[3] AS hi, a.actual
  FROM w JOIN a ON w.transformer_id = a.transformer_id AND w.measure = a.measure AND w.ds = a.ds
)
SELECT transformer_id, measure, count(*)::BIGINT AS n, avg(abs(yhat - actual)) AS mae, sqrt(avg((yhat - actual) ^ 2)) AS rmse,
       avg(yhat - actual) AS bias, avg(CASE WHEN lo <= actual AND actual <= hi THEN 1.0 ELSE 0.0 END) AS coverage
FROM p GROUP BY transformer_id, measure
