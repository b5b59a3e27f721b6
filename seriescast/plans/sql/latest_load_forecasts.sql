WITH f AS (
  SELECT transformer_id, upper(regexp_replace(measure, '^\s+|\s+$', '', 'g')) AS measure, ds, yhat, issued_at, run_id
  FROM load_forecasts WHERE yhat IS NOT NULL
), w AS (
  SELECT transformer_id, measure, ds, arg_max(yhat, (issued_at, run_id, yhat)) AS yhat FROM f
  WHERE measure IN ('HUFL', 'HULL', 'LUFL', 'LULL') GROUP BY ALL
)
SELECT transformer_id, ds,
  max(yhat) FILTER (WHERE measure = 'HUFL') AS HUFL, max(yhat) FILTER (WHERE measure = 'HULL') AS HULL,
  max(yhat) FILTER (WHERE measure = 'LUFL') AS LUFL, max(yhat) FILTER (WHERE measure = 'LULL') AS LULL
FROM w GROUP BY transformer_id, ds
