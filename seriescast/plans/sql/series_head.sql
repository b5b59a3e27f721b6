SELECT transformer_id, position::INTEGER AS position, ds, HUFL, HULL, MUFL, MULL, LUFL, LULL, OT
FROM (SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY ds) AS position FROM clean)
WHERE position <= 5
