SELECT transformer_id, ds, rn AS position, CASE WHEN rn > n - ceil(n * 0.3::DOUBLE) THEN 'test' ELSE 'train' END AS split
FROM (SELECT transformer_id, ds, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS rn,
             count(*) OVER (PARTITION BY transformer_id) AS n FROM clean)
