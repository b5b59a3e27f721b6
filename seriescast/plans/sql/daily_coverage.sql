WITH days AS (SELECT transformer_id, ds::DATE AS day, count(*) AS hp, count(OT) AS ho FROM clean GROUP BY ALL),
span AS (SELECT transformer_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days GROUP BY transformer_id)
SELECT s.transformer_id, s.day, coalesce(d.hp, 0)::BIGINT AS hours_present, coalesce(d.ho, 0)::BIGINT AS hours_with_ot,
       coalesce(d.hp, 0) / 24.0 AS coverage
FROM span s LEFT JOIN days d ON s.transformer_id = d.transformer_id AND s.day = d.day
