WITH tr AS (
  SELECT transformer_id, ds FROM (
    SELECT transformer_id, ds, OT, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS rn,
           count(*) OVER (PARTITION BY transformer_id) AS n_all FROM clean
  ) WHERE rn <= floor(n_all * 0.7::DOUBLE) AND OT IS NOT NULL
), st AS (
  SELECT transformer_id, count(*) AS n, date_diff('second', min(ds), max(ds)) / 86400.0 AS span_days,
         min(step) / 3600.0 AS min_step_hours
  FROM (SELECT transformer_id, ds, date_diff('second', lag(ds) OVER (PARTITION BY transformer_id ORDER BY ds), ds) AS step FROM tr)
  GROUP BY transformer_id
)
SELECT transformer_id, span_days, min_step_hours, span_days >= 730 AS yearly,
       span_days >= 14 AND min_step_hours < 168 AS weekly, span_days >= 2 AND min_step_hours < 24 AS daily
FROM st WHERE n >= 2
