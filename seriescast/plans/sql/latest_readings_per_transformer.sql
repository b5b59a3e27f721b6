SELECT transformer_id, recency::INTEGER AS recency, ds, HUFL, HULL, MUFL, MULL, LUFL, LULL, OT
FROM (SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY ds DESC) AS recency FROM clean)
WHERE recency <= 5
