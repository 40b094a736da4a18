-- Ledger grains with two or more rows.
WITH keyed AS (
  SELECT * FROM stock_movements
  WHERE sala_id IS NOT NULL AND medicamento_id IS NOT NULL AND lote_id IS NOT NULL AND semana_referencia IS NOT NULL
)
SELECT sala_id, medicamento_id, lote_id, semana_referencia, count(*) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed k2
         WHERE k2.sala_id = k.sala_id AND k2.medicamento_id = k.medicamento_id AND k2.lote_id = k.lote_id
           AND k2.semana_referencia = k.semana_referencia)) AS linhas_distintas
FROM keyed k GROUP BY ALL HAVING count(*) > 1
