SELECT transformer_id, count(*)::BIGINT AS n, count(OT)::BIGINT AS n_ot, min(ds) AS first_ds, max(ds) AS last_ds,
       (floor(date_diff('second', min(ds), max(ds)) / 3600.0) + 1)::BIGINT AS expected_hours
FROM clean GROUP BY transformer_id
