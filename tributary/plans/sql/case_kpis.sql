-- Case count and newest update per client, plus an overall row.
WITH refreshed AS (
WITH latest AS (
  SELECT processo_id, data_consulta, payload_bruto FROM case_statuses
  WHERE payload_bruto IS NOT NULL AND processo_id IN (SELECT id FROM court_cases)
  QUALIFY row_number() OVER (PARTITION BY processo_id
    ORDER BY data_consulta IS NULL DESC, data_consulta DESC, payload_bruto DESC) = 1
), parsed AS (
  SELECT processo_id, CAST(payload_bruto AS JSON) AS p FROM latest
  WHERE json_valid(payload_bruto) AND json_type(CAST(payload_bruto AS JSON)) = 'OBJECT'
),
fields AS (
  SELECT processo_id AS id,
         CASE WHEN regexp_matches(substr(json_extract_string(p, '$.dataAjuizamento'), 1, 8), '^\d{8}$')
              THEN CAST(try_strptime(substr(json_extract_string(p, '$.dataAjuizamento'), 1, 8), '%Y%m%d') AS DATE) END
           AS data_ajuizamento,
         json_extract_string(p, '$.grau') AS grau,
         try_cast(try_cast(json_extract_string(p, '$.nivelSigilo') AS DECIMAL(38,10)) AS INTEGER) AS nivel_sigilo,
         json_extract_string(p, '$.classe.nome') AS classe_nome, try_cast(try_cast(json_extract_string(p, '$.classe.codigo') AS DECIMAL(38,10)) AS BIGINT) AS classe_codigo,
         json_extract_string(p, '$.formato.nome') AS formato_nome, try_cast(try_cast(json_extract_string(p, '$.formato.codigo') AS DECIMAL(38,10)) AS BIGINT) AS formato_codigo,
         json_extract_string(p, '$.sistema.nome') AS sistema_nome, try_cast(try_cast(json_extract_string(p, '$.sistema.codigo') AS DECIMAL(38,10)) AS BIGINT) AS sistema_codigo,
         json_extract_string(p, '$.tribunal') AS tribunal,
         json_extract_string(p, '$.orgaoJulgador.nome') AS orgao_julgador_nome,
         try_cast(try_cast(json_extract_string(p, '$.orgaoJulgador.codigo') AS DECIMAL(38,10)) AS BIGINT) AS orgao_julgador_codigo,
         try_cast(try_cast(json_extract_string(p, '$.orgaoJulgador.codigoMunicipioIBGE') AS DECIMAL(38,10)) AS BIGINT) AS orgao_julgador_municipio_ibge,
         json_extract_string(p, '$.assuntos[0].nome') AS assunto_1_nome, try_cast(try_cast(json_extract_string(p, '$.assuntos[0].codigo') AS DECIMAL(38,10)) AS BIGINT) AS assunto_1_codigo,
         TIMESTAMP '2026-06-15 12:00:00' AS ultima_atualizacao
  FROM parsed
)
SELECT c.id, c.cliente_id, c.numero_processo, c.tribunal_alias, f.* EXCLUDE (id)
FROM court_cases c LEFT JOIN fields f ON c.id = f.id
), joined AS (
  SELECT r.cliente_id, l.nome AS cliente_nome, r.ultima_atualizacao FROM refreshed r JOIN law_clients l ON r.cliente_id = l.id
)
SELECT cliente_id, cliente_nome, count(*) AS qtd_processos, max(ultima_atualizacao) AS ultima_atualizacao
FROM joined GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*), max(ultima_atualizacao) FROM joined
