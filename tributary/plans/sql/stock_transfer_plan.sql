-- Lots to move between rooms: of each medicine, the nth unit offered covers the nth unit needed.
WITH lots AS ({expiry_loss_forecast}), weekly AS ({build_fact_estoque_semanal}),
offers AS (
  SELECT medicamento_key, lote_key, sala_key, floor(perda_unidades) AS units,
         sum(floor(perda_unidades)) OVER (PARTITION BY medicamento_key ORDER BY data_validade, lote_key, sala_key) AS upto
  FROM lots WHERE data_validade >= DATE '2026-07-29' AND perda_unidades >= 1
), sold AS (
  SELECT sala_key, medicamento_key, sum(coalesce(saidas, 0)) AS units FROM weekly
  WHERE semana_referencia BETWEEN DATE '2026-06-03' AND DATE '2026-07-01' GROUP BY ALL
), stock AS (
  SELECT sala_key, medicamento_key, coalesce(sum(estoque) FILTER (data_validade IS NULL OR data_validade > DATE '2026-07-01'), 0) AS units
  FROM lots GROUP BY ALL
), short AS (
  SELECT sala_key, medicamento_key, sold.units - stock.units AS units FROM sold JOIN stock USING (sala_key, medicamento_key)
  WHERE sold.units > stock.units
), needs AS (
  SELECT *, sum(units) OVER (PARTITION BY medicamento_key ORDER BY units DESC, sala_key) AS upto FROM short
)
SELECT o.medicamento_key, o.lote_key, o.sala_key AS sala_origem_key, n.sala_key AS sala_destino_key,
       CAST(least(o.upto, n.upto) - greatest(o.upto - o.units, n.upto - n.units) AS BIGINT) AS quantidade
FROM offers o JOIN needs n ON n.medicamento_key = o.medicamento_key AND o.upto > n.upto - n.units AND n.upto > o.upto - o.units
