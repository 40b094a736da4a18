-- Room dimension after a first load of older rows and an upsert of all rows.
WITH d1 AS (
SELECT row_number() OVER (ORDER BY sala_id) AS sala_key, sala_id, nome, regiao, cidade, uf, capacidade_m3,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM (SELECT * FROM (SELECT DISTINCT sala_id, nome, regiao, cidade, uf, capacidade_m3, createdt FROM stock_rooms WHERE sala_id IS NOT NULL AND createdt < TIMESTAMP '2025-06-01 00:00:00')
      QUALIFY row_number() OVER (PARTITION BY sala_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, regiao DESC NULLS LAST, cidade DESC NULLS LAST, uf DESC NULLS LAST, capacidade_m3 DESC NULLS LAST) = 1)
), b2 AS (
  SELECT sala_id, nome, regiao, cidade, uf, capacidade_m3 FROM (SELECT DISTINCT sala_id, nome, regiao, cidade, uf, capacidade_m3, createdt FROM stock_rooms WHERE sala_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY sala_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, regiao DESC NULLS LAST, cidade DESC NULLS LAST, uf DESC NULLS LAST, capacidade_m3 DESC NULLS LAST) = 1
)
SELECT d1.sala_key, b.sala_id, b.nome, b.regiao, b.cidade, b.uf, b.capacidade_m3, d1.createdtm, TIMESTAMP '2026-07-02 00:00:00' AS changedtm
FROM b2 b JOIN d1 ON b.sala_id = d1.sala_id
UNION ALL
SELECT (SELECT coalesce(max(sala_key), 0) FROM d1) + row_number() OVER (ORDER BY b.sala_id), b.sala_id, b.nome, b.regiao, b.cidade, b.uf, b.capacidade_m3,
       TIMESTAMP '2026-07-02 00:00:00', CAST(NULL AS TIMESTAMP)
FROM b2 b WHERE b.sala_id NOT IN (SELECT sala_id FROM d1)
UNION ALL
SELECT * FROM d1 WHERE sala_id NOT IN (SELECT sala_id FROM b2)
