SELECT transformer_id, ds,
  sin(2 * pi() * 1 * d / 30.5) AS sin_1, cos(2 * pi() * 1 * d / 30.5) AS cos_1,
  sin(2 * pi() * 2 * d / 30.5) AS sin_2, cos(2 * pi() * 2 * d / 30.5) AS cos_2,
  sin(2 * pi() * 3 * d / 30.5) AS sin_3, cos(2 * pi() * 3 * d / 30.5) AS cos_3,
  sin(2 * pi() * 4 * d / 30.5) AS sin_4, cos(2 * pi() * 4 * d / 30.5) AS cos_4,
  sin(2 * pi() * 5 * d / 30.5) AS sin_5, cos(2 * pi() * 5 * d / 30.5) AS cos_5
FROM (SELECT transformer_id, ds, epoch(ds) / 86400.0 AS d FROM clean)
