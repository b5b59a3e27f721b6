WITH long AS (
  SELECT transformer_id, unnest(['HUFL', 'HULL', 'MUFL', 'MULL', 'LUFL', 'LULL', 'OT']) AS channel,
         unnest([HUFL, HULL, MUFL, MULL, LUFL, LULL, OT]) AS v
  FROM clean
)
SELECT transformer_id, channel, count(*)::BIGINT AS n, (count(*) - count(v))::BIGINT AS nulls,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM long GROUP BY transformer_id, channel
