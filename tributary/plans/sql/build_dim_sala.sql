-- First load of the room dimension.
SELECT row_number() OVER (ORDER BY sala_id) AS sala_key, sala_id, nome, regiao, cidade, uf, capacidade_m3,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM (SELECT * FROM (SELECT DISTINCT sala_id, nome, regiao, cidade, uf, capacidade_m3, createdt FROM stock_rooms WHERE sala_id IS NOT NULL )
      QUALIFY row_number() OVER (PARTITION BY sala_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, regiao DESC NULLS LAST, cidade DESC NULLS LAST, uf DESC NULLS LAST, capacidade_m3 DESC NULLS LAST) = 1)