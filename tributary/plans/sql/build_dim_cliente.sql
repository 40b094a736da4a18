-- First load of the customer dimension.
WITH newest AS (
  SELECT DISTINCT cliente_id, nome, tipo_cliente, cidade, uf, sala_id_principal, createdt FROM pharmacy_customers
  QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY createdt DESC NULLS LAST, nome DESC NULLS LAST, tipo_cliente DESC NULLS LAST,
                             cidade DESC NULLS LAST, uf DESC NULLS LAST, sala_id_principal DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY cliente_id) AS cliente_key, cliente_id, nome, tipo_cliente, cidade, uf, sala_id_principal,
       TIMESTAMP '2026-07-01 00:00:00' AS createdtm, CAST(NULL AS TIMESTAMP) AS changedtm
FROM newest
