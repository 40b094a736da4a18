-- Distinct non-null vehicles per route, sign and UTC hour.
WITH silver AS (
WITH flat AS (
  SELECT s.file_path, r.i AS route_pos, v.j AS vehicle_pos, s.ingestion_timestamp_utc, s.data.hr AS hr,
         s.data.l[r.i] AS route, s.data.l[r.i].vs[v.j] AS veh
  FROM position_snapshots s,
       range(1, coalesce(len(s.data.l), 0) + 1) r(i),
       range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
  WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL
), typed AS (
  SELECT file_path, route_pos, vehicle_pos,
         CASE WHEN regexp_matches(ingestion_timestamp_utc, '^\s*\d{4}-\d{2}-\d{2}')
              THEN timezone('UTC', try_cast(ingestion_timestamp_utc AS TIMESTAMPTZ)) END AS ingestion_timestamp_utc,
         hr AS hora_referencia_api,
         try_cast(try_cast(route.cl AS DECIMAL(38,10)) AS BIGINT) AS codigo_linha,
         route.c AS letreiro_linha,
         try_cast(try_cast(route.sl AS DECIMAL(38,10)) AS INTEGER) AS sentido,
         try_cast(try_cast(route.qv AS DECIMAL(38,10)) AS INTEGER) AS qtd_veiculos_linha,
         veh.p AS prefixo_veiculo,
         CASE lower(trim(veh.a)) WHEN 'true' THEN true WHEN 'false' THEN false END AS acessivel,
         CASE WHEN regexp_matches(veh.ta, '^\s*\d{4}-\d{2}-\d{2}')
              THEN timezone('UTC', try_cast(veh.ta AS TIMESTAMPTZ)) END AS timestamp_captura,
         try_cast(veh.py AS DOUBLE) AS latitude, try_cast(veh.px AS DOUBLE) AS longitude
  FROM flat
), clean AS (
  SELECT * FROM typed
  WHERE timestamp_captura IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
)
SELECT ingestion_timestamp_utc, hora_referencia_api, codigo_linha, letreiro_linha, sentido, qtd_veiculos_linha,
       prefixo_veiculo, acessivel, timestamp_captura, latitude, longitude
FROM clean
QUALIFY row_number() OVER (PARTITION BY prefixo_veiculo, timestamp_captura
                           ORDER BY file_path, route_pos, vehicle_pos) = 1
)
SELECT codigo_linha, letreiro_linha, date_trunc('hour', timestamp_captura) AS data_hora,
       count(DISTINCT prefixo_veiculo) AS qtd_veiculos_ativos
FROM silver
WHERE codigo_linha IS NOT NULL AND letreiro_linha IS NOT NULL
GROUP BY ALL
