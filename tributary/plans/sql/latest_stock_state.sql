-- Newest ledger row per room and medicine.
WITH state AS (
  SELECT sala_id, medicamento_id, semana_referencia AS ultima_semana, saldo_final, lote_id
  FROM stock_movements
  WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND semana_referencia IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sala_id, medicamento_id
                             ORDER BY semana_referencia DESC, lote_id DESC NULLS LAST, saldo_final DESC) = 1
)
SELECT * FROM state
