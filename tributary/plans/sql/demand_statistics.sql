-- Demand statistics and predictability tier per series.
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
stats AS (
  SELECT sala_key, medicamento_key, avg(saidas) AS mu, stddev_pop(saidas) AS sd,
         CASE WHEN avg(saidas) > 0 THEN 100 * stddev_pop(saidas) / avg(saidas) ELSE 0 END AS cv
  FROM hist GROUP BY ALL
), tiers AS (
  SELECT *, CASE WHEN cv < 15 THEN 'ALTA' WHEN cv < 30 THEN 'MEDIA' WHEN cv < 50 THEN 'BAIXA' ELSE 'MUY BAIXA' END AS nivel_previsibilidade
  FROM stats
)
SELECT sala_key, medicamento_key, CAST(round(CAST(mu AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS media_historica, CAST(round(CAST(sd AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS desvio_historico,
       CAST(round(CAST(cv AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS coeficiente_variacao, nivel_previsibilidade,
       CAST(CASE nivel_previsibilidade WHEN 'ALTA' THEN 10 WHEN 'MEDIA' THEN 25 WHEN 'BAIXA' THEN 50 ELSE 100 END AS INTEGER)
         AS estoque_adicional_percentual,
       CASE nivel_previsibilidade
         WHEN 'ALTA' THEN 'Previsivel - manter estoque normal com 10% de margem'
         WHEN 'MEDIA' THEN 'Moderadamente previsivel - manter estoque com 25% de margem'
         WHEN 'BAIXA' THEN 'Baixa previsibilidade - manter estoque com 50% de margem'
         ELSE 'Muito imprevisivel - manter estoque com 100% de margem (dobro)' END AS recomendacao
FROM tiers
