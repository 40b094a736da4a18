-- Requests that cannot be registered, with the first reason.
WITH routed AS (
  SELECT request_id, requested_at, numero_processo, regexp_replace(cliente_nome, '^\s+|\s+$', '', 'g') AS nome, numero_limpo,
         CASE WHEN substr(numero_limpo, 14, 1) = '3' THEN 'stj'
              WHEN substr(numero_limpo, 14, 1) = '4' AND court BETWEEN 1 AND 6 THEN 'trf' || court
              WHEN substr(numero_limpo, 14, 1) = '5' AND court BETWEEN 1 AND 24 THEN 'trt' || court
              WHEN substr(numero_limpo, 14, 1) = '8' AND court BETWEEN 1 AND 27 THEN 'tj' || ['ac', 'al', 'ap', 'am', 'ba', 'ce', 'dft', 'es', 'go', 'ma', 'mt', 'ms', 'mg', 'pa', 'pb', 'pr', 'pe', 'pi', 'rj', 'rn', 'rs', 'ro', 'rr', 'sc', 'se', 'sp', 'to'][court]
         END AS tribunal_alias
  FROM (SELECT *, try_cast(substr(numero_limpo, 15, 2) AS INTEGER) AS court
        FROM (SELECT *, CASE WHEN length(regexp_replace(numero_processo, '[^0-9]', '', 'g')) = 20
                             THEN regexp_replace(numero_processo, '[^0-9]', '', 'g') END AS numero_limpo
              FROM case_requests))
), checked AS (
  SELECT *, CASE WHEN numero_limpo IS NULL THEN 'wrong_length'
                 WHEN tribunal_alias IS NULL THEN 'unmapped_court'
                 WHEN nome IS NULL OR nome = '' THEN 'missing_name' END AS motivo
  FROM routed
), valid AS (SELECT * FROM checked WHERE motivo IS NULL)
SELECT request_id, numero_processo, motivo FROM checked WHERE motivo IS NOT NULL
