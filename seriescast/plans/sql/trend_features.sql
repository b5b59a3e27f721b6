WITH tr AS (
  SELECT transformer_id, ds FROM (
    SELECT transformer_id, ds, OT, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS rn,
           count(*) OVER (PARTITION BY transformer_id) AS n_all FROM clean
  ) WHERE rn <= floor(n_all * 0.7::DOUBLE) AND OT IS NOT NULL
), pos AS (
  SELECT transformer_id, ds, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) - 1 AS p,
         count(*) OVER (PARTITION BY transformer_id) AS n,
         min(ds) OVER (PARTITION BY transformer_id) AS first, max(ds) OVER (PARTITION BY transformer_id) AS last
  FROM tr
), s AS (
  SELECT DISTINCT transformer_id, n, floor(n * 0.8::DOUBLE) AS h, least(25, floor(n * 0.8::DOUBLE) - 1) AS S FROM pos WHERE n >= 2
), knots AS (
  SELECT transformer_id, j, round_even(j * (h - 1) / S, 0)::BIGINT AS position
  FROM (SELECT transformer_id, h, S, unnest(generate_series(1, S::BIGINT)) AS j FROM s WHERE S >= 1)
)
SELECT k.transformer_id, k.j::INTEGER AS j, k.position, p.ds AS knot_ds,
       date_diff('microsecond', p.first, p.ds) / date_diff('microsecond', p.first, p.last)::DOUBLE AS knot_t
FROM knots k JOIN pos p ON k.transformer_id = p.transformer_id AND k.position = p.p
