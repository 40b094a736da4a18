-- One new raw status per case found in the landed responses.
WITH ok AS (
  SELECT DISTINCT * FROM court_responses
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_extract(body, '$.hits.hits[0]._source') IS NOT NULL
    AND json_type(json_extract(body, '$.hits.hits[0]._source')) <> 'NULL'
), best AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY tribunal_alias, numero_processo
                                              ORDER BY fetched_at DESC, body DESC) = 1
)
SELECT c.id AS processo_id, TIMESTAMP '2026-06-15 12:00:00' AS data_consulta,
       CAST(json_extract(b.body, '$.hits.hits[0]._source') AS VARCHAR) AS payload_bruto
FROM court_cases c JOIN best b USING (tribunal_alias, numero_processo)
