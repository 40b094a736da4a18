-- Every movement ever reported per case, its first query, and whether the case had been queried before.
WITH payloads AS (
  SELECT processo_id, data_consulta, CAST(payload_bruto AS JSON) AS p FROM case_statuses
  WHERE processo_id IN (SELECT id FROM court_cases) AND json_valid(payload_bruto)
    AND json_type(CASE WHEN json_valid(payload_bruto) THEN CAST(payload_bruto AS JSON) END) = 'OBJECT'
), moves AS (
  SELECT processo_id, data_consulta, unnest(CAST(json_extract(p, '$.movimentos') AS JSON[])) AS m
  FROM payloads WHERE json_type(p, '$.movimentos') = 'ARRAY'
), firsts AS (
  SELECT processo_id, try_cast(try_cast(json_extract_string(m, '$.codigo') AS DECIMAL(38,10)) AS BIGINT) AS codigo,
         json_extract_string(m, '$.nome') AS nome, json_extract_string(m, '$.dataHora') AS data_hora,
         min(data_consulta) AS primeira_consulta
  FROM moves WHERE json_type(m) = 'OBJECT' GROUP BY ALL
)
SELECT f.*, coalesce(s.first_query < f.primeira_consulta, false) AS novidade
FROM firsts f JOIN (SELECT processo_id, min(data_consulta) AS first_query FROM payloads GROUP BY ALL) s USING (processo_id)
