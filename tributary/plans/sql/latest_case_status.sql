-- Newest non-null payload per known case.
WITH latest AS (
  SELECT processo_id, data_consulta, payload_bruto FROM case_statuses
  WHERE payload_bruto IS NOT NULL AND processo_id IN (SELECT id FROM court_cases)
  QUALIFY row_number() OVER (PARTITION BY processo_id
    ORDER BY data_consulta IS NULL DESC, data_consulta DESC, payload_bruto DESC) = 1
), parsed AS (
  SELECT processo_id, CAST(payload_bruto AS JSON) AS p FROM latest
  WHERE json_valid(payload_bruto) AND json_type(CAST(payload_bruto AS JSON)) = 'OBJECT'
)
SELECT * FROM latest
