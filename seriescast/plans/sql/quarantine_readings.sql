SELECT transformer_id, substation_id, ds_raw AS ds, r_HUFL AS HUFL, r_HULL AS HULL, r_MUFL AS MUFL, r_MULL AS MULL,
       r_LUFL AS LUFL, r_LULL AS LULL, r_OT AS OT, received_at, feed, reason
FROM (
  SELECT s.*,
    CASE WHEN s.ds_ts IS NULL THEN 'bad_ds'
         WHEN NOT s.known THEN 'unknown_transformer'
         WHEN z.tuples > 1 AND s.received_at = t.best_at AND s.feed_rank = t.best_rank THEN 'conflict' END AS reason
  FROM staged s
  LEFT JOIN tier_size z ON s.transformer_id = z.transformer_id AND s.ds_ts = z.ds_ts
  LEFT JOIN (SELECT transformer_id, ds_ts, max(received_at) AS best_at, min(feed_rank) AS best_rank FROM top_tier GROUP BY ALL) t
    ON s.transformer_id = t.transformer_id AND s.ds_ts = t.ds_ts
) WHERE reason IS NOT NULL
