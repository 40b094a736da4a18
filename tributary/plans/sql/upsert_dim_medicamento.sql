-- Medicine dimension after a first load of older rows and an upsert of all rows.
WITH d1 AS (
SELECT row_number() OVER (ORDER BY medicamento_id) AS medicamento_key, medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM (SELECT * FROM (SELECT DISTINCT medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado, createdt FROM medicines WHERE medicamento_id IS NOT NULL AND createdt < TIMESTAMP '2025-07-01 00:00:00')
      QUALIFY row_number() OVER (PARTITION BY medicamento_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, fabricante DESC NULLS LAST, principio_ativo DESC NULLS LAST, preco_unitario DESC NULLS LAST, validade_dias_padrao DESC NULLS LAST, armazenamento_refrigerado DESC NULLS LAST) = 1)
), b2 AS (
  SELECT medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado FROM (SELECT DISTINCT medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado, createdt FROM medicines WHERE medicamento_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY medicamento_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, categoria DESC NULLS LAST, fabricante DESC NULLS LAST, principio_ativo DESC NULLS LAST, preco_unitario DESC NULLS LAST, validade_dias_padrao DESC NULLS LAST, armazenamento_refrigerado DESC NULLS LAST) = 1
)
SELECT d1.medicamento_key, b.medicamento_id, b.nome, b.categoria, b.fabricante, b.principio_ativo, b.preco_unitario, b.validade_dias_padrao, b.armazenamento_refrigerado, d1.createdtm, TIMESTAMP '2026-07-02 00:00:00' AS changedtm
FROM b2 b JOIN d1 ON b.medicamento_id = d1.medicamento_id
UNION ALL
SELECT (SELECT coalesce(max(medicamento_key), 0) FROM d1) + row_number() OVER (ORDER BY b.medicamento_id), b.medicamento_id, b.nome, b.categoria, b.fabricante, b.principio_ativo, b.preco_unitario, b.validade_dias_padrao, b.armazenamento_refrigerado,
       TIMESTAMP '2026-07-02 00:00:00', CAST(NULL AS TIMESTAMP)
FROM b2 b WHERE b.medicamento_id NOT IN (SELECT medicamento_id FROM d1)
UNION ALL
SELECT * FROM d1 WHERE medicamento_id NOT IN (SELECT medicamento_id FROM b2)
