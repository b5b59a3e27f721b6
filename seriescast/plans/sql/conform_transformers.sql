WITH t AS (
  SELECT transformer_id, substation_id, upper(regexp_replace(serial_no, '^\s+|\s+$', '', 'g')) AS serial_no,
         upper(regexp_replace(cooling, '^\s+|\s+$', '', 'g')) AS cooling, rating_kva, oil_limit_c, commissioned
  FROM transformers
)
SELECT t.*, (t.substation_id IS NOT NULL AND t.substation_id IN (SELECT substation_id FROM substations)) AS substation_known,
       (count(*) OVER (PARTITION BY serial_no) > 1) AS duplicate_serial
FROM t
