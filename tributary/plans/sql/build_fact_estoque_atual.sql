-- Every raw row of each pair's latest week, with keys and the month's lower limit.
WITH ds AS (
SELECT row_number() OVER (ORDER BY sala_id) AS sala_key, sala_id, nome, regiao, cidade, uf, capacidade_m3,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM (SELECT * FROM (SELECT DISTINCT sala_id, nome, regiao, cidade, uf, capacidade_m3, createdt FROM stock_rooms WHERE sala_id IS NOT NULL )
      QUALIFY row_number() OVER (PARTITION BY sala_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST) = 1)
), dm AS (
SELECT row_number() OVER (ORDER BY medicamento_id) AS medicamento_key, medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM (SELECT * FROM (SELECT DISTINCT medicamento_id, nome, categoria, fabricante, principio_ativo, preco_unitario, validade_dias_padrao, armazenamento_refrigerado, createdt FROM medicines WHERE medicamento_id IS NOT NULL )
      QUALIFY row_number() OVER (PARTITION BY medicamento_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST) = 1)
), dl AS (
SELECT row_number() OVER (ORDER BY lote_id) AS lote_key, lote_id, data_fabricacao, data_validade, quantidade_inicial,
       TIMESTAMP '2026-07-01 00:00:00' AS createdt, TIMESTAMP '2026-07-01 00:00:00' AS changedtm
FROM (SELECT DISTINCT lote_id, data_fabricacao, data_validade, quantidade_inicial FROM stock_lots WHERE lote_id IS NOT NULL)
),
cur AS (
  SELECT ds.sala_key, dm.medicamento_key, dl.lote_key, k.semana_referencia, k.saldo_inicial, k.entradas, k.saidas,
         k.saldo_final, l.limite_inferior
  FROM (SELECT * FROM stock_movements
        WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND semana_referencia IS NOT NULL
        QUALIFY semana_referencia = max(semana_referencia) OVER (PARTITION BY sala_id, medicamento_id)) k
  JOIN ds ON k.sala_id = ds.sala_id JOIN dm ON k.medicamento_id = dm.medicamento_id JOIN dl ON k.lote_id = dl.lote_id
  LEFT JOIN monthly_limits l ON l.sala_id = k.sala_id AND l.medicamento_id = k.medicamento_id
       AND date_trunc('month', l.mes_referencia) = date_trunc('month', k.semana_referencia)
  WHERE k.lote_id IN (SELECT lote_id FROM stock_lots)
)
SELECT *, TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm FROM cur
