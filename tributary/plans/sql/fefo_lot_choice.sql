-- First-expired-first-out lot per missing week.
WITH state AS (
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
)
SELECT * FROM fefo
