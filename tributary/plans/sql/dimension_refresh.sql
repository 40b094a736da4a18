-- All dimensions after two refreshes: masters upserted from the older rows and then all, lots and calendar replaced.
WITH lots AS ({build_dim_lote}), weeks AS ({build_dim_tempo}),
old_clients AS (
  SELECT cliente_id, row_number() OVER (ORDER BY cliente_id) AS cliente_key
  FROM (SELECT DISTINCT cliente_id FROM pharmacy_customers WHERE createdt < TIMESTAMP '2025-06-01 00:00:00')
), clients AS (
  SELECT cliente_id, nome FROM pharmacy_customers
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST) = 1
), new_clients AS (
  SELECT cliente_id, row_number() OVER (ORDER BY cliente_id) + (SELECT count(*) FROM old_clients) AS cliente_key
  FROM clients WHERE cliente_id NOT IN (SELECT cliente_id FROM old_clients)
)
SELECT 'dim_sala' AS dimensao, sala_key AS chave, sala_id AS id, CAST(NULL AS DATE) AS semana_referencia, nome, createdtm, changedtm
FROM ({upsert_dim_sala})
UNION ALL
SELECT 'dim_medicamento', medicamento_key, medicamento_id, NULL, nome, createdtm, changedtm FROM ({upsert_dim_medicamento})
UNION ALL
SELECT 'dim_cliente', cliente_key, cliente_id, NULL, nome, TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-02 00:00:00'
FROM old_clients JOIN clients USING (cliente_id)
UNION ALL
SELECT 'dim_cliente', cliente_key, cliente_id, NULL, nome, TIMESTAMP '2026-07-02 00:00:00', NULL
FROM new_clients JOIN clients USING (cliente_id)
UNION ALL
SELECT 'dim_lote', lote_key, lote_id, NULL, NULL, TIMESTAMP '2026-07-02 00:00:00', TIMESTAMP '2026-07-02 00:00:00' FROM lots
UNION ALL
SELECT 'dim_tempo', tempo_key, NULL, semana_referencia, NULL, TIMESTAMP '2026-07-02 00:00:00', TIMESTAMP '2026-07-02 00:00:00' FROM weeks
