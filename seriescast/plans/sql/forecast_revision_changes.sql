WITH f AS (
  SELECT DISTINCT transformer_id, upper(regexp_replace(measure, '^\s+|\s+$', '', 'g')) AS measure, ds, yhat, yhat_lower, yhat_upper, issued_at, run_id
  FROM load_forecasts WHERE yhat IS NOT NULL
), h AS (
  SELECT transformer_id, measure, ds, count(DISTINCT issued_at) AS issues,
         arg_max(yhat, (issued_at, run_id, yhat)) - arg_min(yhat, (issued_at, run_id, yhat)) AS rev
  FROM f GROUP BY ALL
)
SELECT transformer_id, measure, count(*)::BIGINT AS revised_hours, avg(abs(rev)) AS mean_abs_revision, max(abs(rev)) AS max_abs_revision
FROM h WHERE issues >= 2 GROUP BY transformer_id, measure
