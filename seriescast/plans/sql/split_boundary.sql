SELECT transformer_id, max(n)::BIGINT AS n,
       count(*) FILTER (WHERE rn <= floor(n * 0.7::DOUBLE))::BIGINT AS train_rows_fraction,
       min(ds) FILTER (WHERE rn > floor(n * 0.7::DOUBLE)) AS boundary_fraction,
       count(*) FILTER (WHERE rn <= n - ceil(n * 0.3::DOUBLE))::BIGINT AS train_rows_test,
       min(ds) FILTER (WHERE rn > n - ceil(n * 0.3::DOUBLE)) AS boundary_test
FROM (SELECT transformer_id, ds, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS rn,
             count(*) OVER (PARTITION BY transformer_id) AS n FROM clean)
GROUP BY transformer_id
