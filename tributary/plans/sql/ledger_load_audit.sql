-- Ledger rows per week by where they went: unknown room, medicine or lot, replaced, or published.
SELECT semana_referencia, destino, count(*) AS linhas, coalesce(sum(saidas), 0) AS saidas
FROM (
  SELECT semana_referencia, saidas,
         CASE WHEN known < 4 THEN ['sala_desconhecida', 'medicamento_desconhecido', 'lote_desconhecido'][known]
              WHEN row_number() OVER (PARTITION BY known, sala_id, medicamento_id, lote_id, semana_referencia
                ORDER BY saldo_inicial NULLS LAST, entradas NULLS LAST, saidas NULLS LAST, saldo_final NULLS LAST,
                         ruptura_estoque NULLS LAST, valor_venda_unitario NULLS LAST) = 1 THEN 'publicada'
              ELSE 'substituida' END AS destino
  FROM (SELECT *, CASE WHEN NOT coalesce(sala_id IN (SELECT sala_id FROM stock_rooms WHERE sala_id IS NOT NULL), false) THEN 1
                       WHEN NOT coalesce(medicamento_id IN (SELECT medicamento_id FROM medicines WHERE medicamento_id IS NOT NULL), false) THEN 2
                       WHEN NOT coalesce(lote_id IN (SELECT lote_id FROM stock_lots WHERE lote_id IS NOT NULL), false) THEN 3
                       ELSE 4 END AS known
        FROM stock_movements)
)
GROUP BY ALL
