SELECT transformer_id, prev + INTERVAL 1 HOUR AS gap_start, ds - INTERVAL 1 HOUR AS gap_end,
       (round(date_diff('second', prev, ds) / 3600.0) - 1)::BIGINT AS missing_hours
FROM (SELECT transformer_id, ds, lag(ds) OVER (PARTITION BY transformer_id ORDER BY ds) AS prev FROM clean)
WHERE round(date_diff('second', prev, ds) / 3600.0) > 1
