WITH r AS (SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS pos FROM clean),
k AS (
  SELECT *,
    last_value(HUFL IGNORE NULLS) OVER fw AS HUFL_v0, last_value(CASE WHEN HUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS HUFL_r0,
    last_value(HUFL IGNORE NULLS) OVER bw AS HUFL_v1, last_value(CASE WHEN HUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS HUFL_r1,
    last_value(HULL IGNORE NULLS) OVER fw AS HULL_v0, last_value(CASE WHEN HULL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS HULL_r0,
    last_value(HULL IGNORE NULLS) OVER bw AS HULL_v1, last_value(CASE WHEN HULL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS HULL_r1,
    last_value(MUFL IGNORE NULLS) OVER fw AS MUFL_v0, last_value(CASE WHEN MUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS MUFL_r0,
    last_value(MUFL IGNORE NULLS) OVER bw AS MUFL_v1, last_value(CASE WHEN MUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS MUFL_r1,
    last_value(MULL IGNORE NULLS) OVER fw AS MULL_v0, last_value(CASE WHEN MULL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS MULL_r0,
    last_value(MULL IGNORE NULLS) OVER bw AS MULL_v1, last_value(CASE WHEN MULL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS MULL_r1,
    last_value(LUFL IGNORE NULLS) OVER fw AS LUFL_v0, last_value(CASE WHEN LUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS LUFL_r0,
    last_value(LUFL IGNORE NULLS) OVER bw AS LUFL_v1, last_value(CASE WHEN LUFL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS LUFL_r1,
    last_value(LULL IGNORE NULLS) OVER fw AS LULL_v0, last_value(CASE WHEN LULL IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS LULL_r0,
    last_value(LULL IGNORE NULLS) OVER bw AS LULL_v1, last_value(CASE WHEN LULL IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS LULL_r1,
    last_value(OT IGNORE NULLS) OVER fw AS OT_v0, last_value(CASE WHEN OT IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS OT_r0,
    last_value(OT IGNORE NULLS) OVER bw AS OT_v1, last_value(CASE WHEN OT IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS OT_r1
  FROM r
  WINDOW fw AS (PARTITION BY transformer_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY transformer_id ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT transformer_id, ds,
  coalesce(HUFL, CASE WHEN HUFL_r1 IS NOT NULL THEN HUFL_v0 + (HUFL_v1 - HUFL_v0) * (pos - HUFL_r0) / (HUFL_r1 - HUFL_r0) ELSE HUFL_v0 END) AS HUFL,
  coalesce(HULL, CASE WHEN HULL_r1 IS NOT NULL THEN HULL_v0 + (HULL_v1 - HULL_v0) * (pos - HULL_r0) / (HULL_r1 - HULL_r0) ELSE HULL_v0 END) AS HULL,
  coalesce(MUFL, CASE WHEN MUFL_r1 IS NOT NULL THEN MUFL_v0 + (MUFL_v1 - MUFL_v0) * (pos - MUFL_r0) / (MUFL_r1 - MUFL_r0) ELSE MUFL_v0 END) AS MUFL,
  coalesce(MULL, CASE WHEN MULL_r1 IS NOT NULL THEN MULL_v0 + (MULL_v1 - MULL_v0) * (pos - MULL_r0) / (MULL_r1 - MULL_r0) ELSE MULL_v0 END) AS MULL,
  coalesce(LUFL, CASE WHEN LUFL_r1 IS NOT NULL THEN LUFL_v0 + (LUFL_v1 - LUFL_v0) * (pos - LUFL_r0) / (LUFL_r1 - LUFL_r0) ELSE LUFL_v0 END) AS LUFL,
  coalesce(LULL, CASE WHEN LULL_r1 IS NOT NULL THEN LULL_v0 + (LULL_v1 - LULL_v0) * (pos - LULL_r0) / (LULL_r1 - LULL_r0) ELSE LULL_v0 END) AS LULL,
  coalesce(OT, CASE WHEN OT_r1 IS NOT NULL THEN OT_v0 + (OT_v1 - OT_v0) * (pos - OT_r0) / (OT_r1 - OT_r0) ELSE OT_v0 END) AS OT
FROM k
