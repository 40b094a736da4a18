-- Stock that expires unsold: each pair's lots sell one after the other, in order of expiry, at recent demand.
-- Units sold are counted in 28ths, so that they stay whole numbers.
WITH RECURSIVE weekly AS ({build_fact_estoque_semanal}), dl AS ({build_dim_lote}),
demand AS (
  SELECT sala_key, medicamento_key, sum(coalesce(saidas, 0)) AS d FROM weekly
  WHERE semana_referencia BETWEEN DATE '2026-06-03' AND DATE '2026-07-01' GROUP BY ALL
), lots AS (
  SELECT w.sala_key, w.medicamento_key, w.lote_key, dl.data_validade, greatest(w.saldo_final, 0) AS estoque, w.valor_venda_unitario,
         coalesce(d.d, 0) * greatest(dl.data_validade - DATE '2026-07-01', 0) AS sellable,
         row_number() OVER (PARTITION BY w.sala_key, w.medicamento_key ORDER BY dl.data_validade NULLS LAST, w.lote_key) AS n
  FROM (SELECT * FROM weekly QUALIFY semana_referencia = max(semana_referencia) OVER (PARTITION BY sala_key, medicamento_key)) w
  JOIN dl ON dl.lote_key = w.lote_key
  LEFT JOIN demand d ON d.sala_key = w.sala_key AND d.medicamento_key = w.medicamento_key
), sales AS (
  SELECT sala_key, medicamento_key, CAST(0 AS BIGINT) AS n, CAST(0 AS HUGEINT) AS sold, CAST(0 AS HUGEINT) AS sold_before
  FROM lots WHERE n = 1
  UNION ALL
  SELECT l.sala_key, l.medicamento_key, l.n, s.sold + least(greatest(l.sellable - s.sold, 0), 28 * l.estoque), s.sold
  FROM sales s JOIN lots l ON l.sala_key = s.sala_key AND l.medicamento_key = s.medicamento_key AND l.n = s.n + 1
  WHERE l.data_validade IS NOT NULL
), lost AS (
  SELECT l.*, CAST(coalesce((200 * (28 * l.estoque - (s.sold - s.sold_before)) + 28) // 56, 0) AS DECIMAL(18, 0)) * 0.01 AS perda
  FROM lots l LEFT JOIN sales s ON s.sala_key = l.sala_key AND s.medicamento_key = l.medicamento_key AND s.n = l.n
)
SELECT sala_key, medicamento_key, lote_key, data_validade, estoque, perda AS perda_unidades, perda * valor_venda_unitario AS valor_perda
FROM lost
