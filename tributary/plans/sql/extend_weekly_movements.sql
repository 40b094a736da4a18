-- New ledger rows up to 2026-08-31.
WITH RECURSIVE state AS (
  SELECT sala_id, medicamento_id, semana_referencia AS ultima_semana, saldo_final, lote_id
  FROM stock_movements
  WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND semana_referencia IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sala_id, medicamento_id
                             ORDER BY semana_referencia DESC, lote_id DESC NULLS LAST, saldo_final DESC) = 1
),
weeks AS (
  SELECT s.sala_id, s.medicamento_id, CAST(g.d AS DATE) AS semana_referencia
  FROM state s, generate_series(s.ultima_semana + 7, DATE '2026-08-31', INTERVAL 7 DAY) g(d)
  WHERE s.ultima_semana + 7 <= DATE '2026-08-31'
),
cand AS (SELECT DISTINCT sala_id, medicamento_id, lote_id, data_validade FROM stock_lots WHERE data_validade IS NOT NULL),
fefo AS (
  SELECT w.sala_id, w.medicamento_id, w.semana_referencia, c.lote_id, c.data_validade
  FROM weeks w JOIN cand c ON c.sala_id = w.sala_id AND c.medicamento_id = w.medicamento_id
  QUALIFY row_number() OVER (PARTITION BY w.sala_id, w.medicamento_id, w.semana_referencia
    ORDER BY (c.data_validade >= w.semana_referencia) DESC,
             CASE WHEN c.data_validade >= w.semana_referencia THEN c.data_validade END ASC,
             CASE WHEN c.data_validade < w.semana_referencia THEN c.data_validade END DESC,
             c.lote_id ASC) = 1
),
flows AS (SELECT DISTINCT sala_id, medicamento_id, semana_referencia, entradas, saidas FROM pending_flows),
steps AS (
  SELECT f.sala_id, f.medicamento_id, f.semana_referencia,
         CAST(row_number() OVER (PARTITION BY f.sala_id, f.medicamento_id ORDER BY f.semana_referencia) AS INTEGER) AS k,
         coalesce(p.entradas, 0) AS entradas, coalesce(p.saidas, 0) AS demanda
  FROM fefo f LEFT JOIN flows p USING (sala_id, medicamento_id, semana_referencia)
),
roll AS (
  SELECT s.sala_id, s.medicamento_id, s.semana_referencia, s.k, st.saldo_final AS saldo_inicial, s.entradas,
         greatest(0, st.saldo_final + s.entradas - s.demanda) AS saldo_final
  FROM steps s JOIN state st USING (sala_id, medicamento_id) WHERE s.k = 1
  UNION ALL
  SELECT s.sala_id, s.medicamento_id, s.semana_referencia, s.k, r.saldo_final, s.entradas,
         greatest(0, r.saldo_final + s.entradas - s.demanda)
  FROM roll r JOIN steps s ON s.sala_id = r.sala_id AND s.medicamento_id = r.medicamento_id AND s.k = r.k + 1
),
rolled AS (
  SELECT sala_id, medicamento_id, semana_referencia, CAST(saldo_inicial AS INTEGER) AS saldo_inicial,
         CAST(entradas AS INTEGER) AS entradas, CAST(saldo_inicial + entradas - saldo_final AS INTEGER) AS saidas,
         CAST(saldo_final AS INTEGER) AS saldo_final, saldo_final = 0 AS ruptura_estoque
  FROM roll
),
price AS (
  SELECT medicamento_id, preco_unitario AS valor_venda_unitario FROM medicines WHERE medicamento_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY medicamento_id ORDER BY createdt DESC NULLS LAST, preco_unitario DESC NULLS LAST) = 1
)
SELECT r.sala_id, r.medicamento_id, r.semana_referencia, CAST(isoyear(r.semana_referencia) AS INTEGER) AS ano,
       CAST(week(r.semana_referencia) AS INTEGER) AS semana_numero, r.saldo_inicial, r.entradas, r.saidas, r.saldo_final,
       r.ruptura_estoque, f.lote_id, p.valor_venda_unitario
FROM rolled r JOIN fefo f USING (sala_id, medicamento_id, semana_referencia) LEFT JOIN price p USING (medicamento_id)
