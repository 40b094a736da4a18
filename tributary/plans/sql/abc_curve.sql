-- ABC classes of medicines by outflow value.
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
)
, per_med AS (
  SELECT medicamento_key,
         CAST(coalesce(sum(CASE WHEN saidas IS NOT NULL AND valor_venda_unitario IS NOT NULL
                                THEN saidas * valor_venda_unitario END), 0) AS DECIMAL(38,2)) AS valor_total
  FROM weekly GROUP BY ALL
), ranked AS (
  SELECT medicamento_key, valor_total,
         CAST(row_number() OVER (ORDER BY valor_total DESC, medicamento_key) AS INTEGER) AS posicao,
         CAST(sum(valor_total) OVER (ORDER BY valor_total DESC, medicamento_key ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / nullif(CAST(sum(valor_total) OVER () AS DOUBLE), 0) AS participacao_acumulada
  FROM per_med
)
SELECT *, CASE WHEN participacao_acumulada <= 0.80 THEN 'A' WHEN participacao_acumulada <= 0.95 THEN 'B' ELSE 'C' END AS classe_abc
FROM ranked
