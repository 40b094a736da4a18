-- Weeks still to post per pair up to 2026-08-31.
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
)
SELECT *, CAST(isoyear(semana_referencia) AS INTEGER) AS ano, CAST(week(semana_referencia) AS INTEGER) AS semana_numero FROM weeks
