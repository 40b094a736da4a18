-- Alert rows per level.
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
),
demand AS (
  SELECT sala_key, medicamento_key, avg(saidas) AS media_saidas_semanal FROM weekly
  WHERE semana_referencia >= DATE '2026-07-01' - INTERVAL 28 DAY GROUP BY ALL
),
alerts AS (
  SELECT c.sala_key, c.medicamento_key, c.lote_key, c.semana_referencia, c.saldo_final AS saldo_atual,
         c.limite_inferior,
         CAST(round(CASE WHEN d.media_saidas_semanal <> 0 THEN c.saldo_final / d.media_saidas_semanal * 7 END, 1)
              AS DECIMAL(10,1)) AS dias_cobertura,
         dl.data_validade, CAST(dl.data_validade - DATE '2026-07-01' AS INTEGER) AS dias_para_vencer
  FROM cur c LEFT JOIN dl ON c.lote_key = dl.lote_key
  LEFT JOIN demand d ON c.sala_key = d.sala_key AND c.medicamento_key = d.medicamento_key
), leveled AS (
  SELECT *,
    CASE WHEN saldo_atual = 0 THEN 'RUPTURA'
         WHEN saldo_atual <= limite_inferior THEN 'CRÍTICO'
         WHEN dias_para_vencer BETWEEN 1 AND 30 THEN 'VENCIMENTO PRÓXIMO'
         WHEN saldo_atual <= 2 * limite_inferior THEN 'ATENÇÃO' ELSE 'OK' END AS nivel_alerta,
    CASE WHEN saldo_atual = 0 THEN 'Sem estoque disponível'
         WHEN saldo_atual <= limite_inferior
           THEN 'Saldo abaixo do limite mínimo (' || CAST(CAST(limite_inferior AS DECIMAL(12,2)) AS VARCHAR) || ' un.)'
         WHEN dias_para_vencer BETWEEN 1 AND 30 THEN 'Lote vence em ' || CAST(dias_para_vencer AS VARCHAR) || ' dias'
         WHEN saldo_atual <= 2 * limite_inferior THEN 'Saldo próximo ao limite mínimo'
         ELSE 'Estoque saudável' END AS motivo_alerta
  FROM alerts
)
SELECT nivel_alerta, count(*) AS qtd FROM leveled GROUP BY ALL
