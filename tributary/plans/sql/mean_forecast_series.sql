-- Flat forecasts of series with fewer than ten lagged rows.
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
weekly AS (
  SELECT ds.sala_key, dm.medicamento_key, dl.lote_key, m.semana_referencia, m.saldo_inicial, m.entradas, m.saidas,
         m.saldo_final, m.ruptura_estoque, m.valor_venda_unitario, l.limite_inferior, l.limite_superior
  FROM stock_movements m
  JOIN ds ON m.sala_id = ds.sala_id JOIN dm ON m.medicamento_id = dm.medicamento_id JOIN dl ON m.lote_id = dl.lote_id
  LEFT JOIN monthly_limits l ON l.sala_id = m.sala_id AND l.medicamento_id = m.medicamento_id
       AND l.mes_referencia = CAST(date_trunc('month', m.semana_referencia) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY ds.sala_key, dm.medicamento_key, dl.lote_key, m.semana_referencia
    ORDER BY m.saldo_inicial NULLS LAST, m.entradas NULLS LAST, m.saidas NULLS LAST, m.saldo_final NULLS LAST,
             m.ruptura_estoque NULLS LAST, m.valor_venda_unitario NULLS LAST, l.limite_inferior NULLS LAST,
             l.limite_superior NULLS LAST) = 1
),
hist AS (
  SELECT * FROM (
    SELECT sala_key, medicamento_key,
           CAST(row_number() OVER (PARTITION BY sala_key, medicamento_key ORDER BY semana_referencia, lote_key) AS INTEGER) AS row_num,
           semana_referencia, lote_key, saidas,
           CAST(dayofweek(semana_referencia) AS INTEGER) AS dia_semana, CAST(month(semana_referencia) AS INTEGER) AS mes,
           CAST(quarter(semana_referencia) AS INTEGER) AS trimestre, CAST(year(semana_referencia) AS INTEGER) AS ano,
           count(*) OVER (PARTITION BY sala_key, medicamento_key) AS n
    FROM weekly WHERE semana_referencia BETWEEN DATE '2023-01-01' AND DATE '2026-04-01')
  WHERE n >= 4
),
lagged AS (
  SELECT * FROM (
    SELECT *, lag(saidas, 1) OVER w AS lag_1, lag(saidas, 2) OVER w AS lag_2, lag(saidas, 3) OVER w AS lag_3,
           lag(saidas, 4) OVER w AS lag_4
    FROM hist WINDOW w AS (PARTITION BY sala_key, medicamento_key ORDER BY row_num))
  WHERE saidas IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL
),
cnt AS (SELECT sala_key, medicamento_key, count(*) AS m, avg(saidas) AS mu FROM lagged GROUP BY ALL),
short AS (
  SELECT s.sala_key, s.medicamento_key, greatest(0, coalesce(c.mu, 0)) AS v
  FROM (SELECT DISTINCT sala_key, medicamento_key FROM hist) s LEFT JOIN cnt c USING (sala_key, medicamento_key)
  WHERE coalesce(c.m, 0) < 10
)
SELECT sala_key, medicamento_key, CAST(t.k AS INTEGER) AS semana_numero,
       CAST((SELECT max(semana_referencia) FROM hist) + CAST(7 * t.k AS INTEGER) AS DATE) AS data_previsao,
       CAST(round(CAST(v AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS previsao_saidas, CAST(round(CAST(v AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS limite_inferior, CAST(round(CAST(v AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS limite_superior
FROM short, range(1, 13) t(k)
