-- Every docket movement of each latest payload.
WITH latest AS (
  SELECT processo_id, data_consulta, payload_bruto FROM case_statuses
  WHERE payload_bruto IS NOT NULL AND processo_id IN (SELECT id FROM court_cases)
  QUALIFY row_number() OVER (PARTITION BY processo_id
    ORDER BY data_consulta IS NULL DESC, data_consulta DESC, payload_bruto DESC) = 1
), parsed AS (
  SELECT processo_id, CAST(payload_bruto AS JSON) AS p FROM latest
  WHERE json_valid(payload_bruto) AND json_type(CAST(payload_bruto AS JSON)) = 'OBJECT'
),
moves AS (
  SELECT processo_id, CAST(i - 1 AS INTEGER) AS posicao, json_extract(p, '$.movimentos[' || (i - 1) || ']') AS m
  FROM parsed, range(1, CAST(coalesce(json_array_length(p, '$.movimentos'), 0) + 1 AS BIGINT)) t(i)
  WHERE json_type(p, '$.movimentos') = 'ARRAY'
)
SELECT processo_id, posicao, json_extract_string(m, '$.nome') AS nome,
       try_cast(try_cast(json_extract_string(m, '$.codigo') AS DECIMAL(38,10)) AS BIGINT) AS codigo,
       json_extract_string(m, '$.dataHora') AS data_hora, json_extract_string(m, '$.orgaoJulgador.nome') AS orgao_nome
FROM moves
