SELECT transformer_id, channel, hour(ds)::INTEGER AS hour_of_day, count(v)::BIGINT AS n, avg(v) AS mean
FROM (UNPIVOT (SELECT transformer_id, ds, HUFL, HULL, MUFL, MULL, LUFL, LULL, OT FROM clean)
      ON HUFL, HULL, MUFL, MULL, LUFL, LULL, OT INTO NAME channel VALUE v)
GROUP BY transformer_id, channel, hour(ds)
