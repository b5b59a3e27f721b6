SELECT transformer_id, ds, false AS is_future FROM clean
UNION ALL
SELECT transformer_id, unnest(generate_series(max(ds) + INTERVAL 1 HOUR, max(ds) + INTERVAL 48 HOUR, INTERVAL 1 HOUR)) AS ds, true AS is_future
FROM clean GROUP BY transformer_id
