-- Spells without stock, valued at the mean outflow of up to four stocked weeks before each.
WITH fact AS (
{build_fact_estoque_semanal}
), prices AS (
{build_dim_medicamento}
), weeks AS (
  SELECT sala_key, medicamento_key, semana_referencia AS semana, coalesce(sum(saidas), 0) AS saidas,
         coalesce(max(saldo_final), 0) > 0 AS stocked
  FROM fact WHERE semana_referencia IS NOT NULL GROUP BY ALL
), spells AS (
  SELECT sala_key, medicamento_key, min(semana) AS inicio, max(semana) AS fim, count(*) AS semanas, sum(saidas) AS saidas
  FROM (SELECT w.*, (SELECT count(*) FROM weeks s WHERE s.stocked AND s.sala_key = w.sala_key
                       AND s.medicamento_key = w.medicamento_key AND s.semana < w.semana) AS before
        FROM weeks w WHERE NOT stocked)
  GROUP BY sala_key, medicamento_key, before
), demand AS (
  SELECT sala_key, medicamento_key, inicio, sum(sold) AS total, count(*) AS n
  FROM (SELECT p.sala_key, p.medicamento_key, p.inicio, w.saidas AS sold
        FROM spells p JOIN weeks w ON w.stocked AND w.sala_key = p.sala_key AND w.medicamento_key = p.medicamento_key
                                  AND w.semana < p.inicio
        QUALIFY row_number() OVER (PARTITION BY p.sala_key, p.medicamento_key, p.inicio ORDER BY w.semana DESC) <= 4)
  GROUP BY ALL
), lost AS (
  SELECT p.*, CASE WHEN n > 0 THEN floor(greatest(semanas * total - p.saidas * n, 0) * 100 / n + 0.5) / 100 END AS perda_unidades
  FROM spells p LEFT JOIN demand USING (sala_key, medicamento_key, inicio)
)
SELECT sala_key, medicamento_key, inicio, fim, semanas, saidas, perda_unidades,
       CAST(perda_unidades AS DECIMAL(12,2)) * preco_unitario AS valor_perda
FROM lost LEFT JOIN prices USING (medicamento_key)
