SELECT substation_id, ds, count(*)::BIGINT AS transformers, sum(HUFL) AS HUFL, sum(HULL) AS HULL, sum(MUFL) AS MUFL,
       sum(MULL) AS MULL, sum(LUFL) AS LUFL, sum(LULL) AS LULL, avg(OT) AS ot_mean, max(OT) AS ot_max
FROM clean GROUP BY substation_id, ds
