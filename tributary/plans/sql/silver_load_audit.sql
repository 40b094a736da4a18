-- One-row audit of a full Silver load.
SELECT (SELECT count(*) FROM position_snapshots WHERE corrupt_record IS NOT NULL) AS arquivos_corrompidos,
       (SELECT count(*) FROM (SELECT s.file_path, CAST(r.i - 1 AS INTEGER) AS route_pos, CAST(v.j - 1 AS INTEGER) AS vehicle_pos,
       s.ingestion_timestamp_utc, s.data.hr AS hr,
       s.data.l[r.i].cl AS cl, s.data.l[r.i].c AS c, s.data.l[r.i].sl AS sl, s.data.l[r.i].qv AS qv,
       s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].a AS a, s.data.l[r.i].vs[v.j].ta AS ta,
       s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
FROM position_snapshots s,
     range(1, coalesce(len(s.data.l), 0) + 1) r(i),
     range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL)) AS linhas_brutas,
       (SELECT count(*) FROM (WITH flat AS (
  SELECT s.file_path, r.i - 1 AS route_pos, v.j - 1 AS vehicle_pos,
         s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].ta AS ta,
         s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
  FROM position_snapshots s,
       range(1, coalesce(len(s.data.l), 0) + 1) r(i),
       range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
  WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL
), typed AS (
  SELECT *,
         CASE WHEN regexp_matches(ta, '^\s*\d{4}-\d{2}-\d{2}') THEN try_cast(ta AS TIMESTAMPTZ) END AS ts,
         try_cast(py AS DOUBLE) AS lat, try_cast(px AS DOUBLE) AS lon
  FROM flat
)
SELECT file_path, CAST(route_pos AS INTEGER) AS route_pos, CAST(vehicle_pos AS INTEGER) AS vehicle_pos,
       p, ta, px, py,
       CASE WHEN ts IS NULL THEN 'timestamp_captura'
            WHEN lat IS NULL OR isnan(lat) THEN 'latitude'
            ELSE 'longitude' END AS reason
FROM typed
WHERE ts IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon))) AS linhas_invalidas,
       (SELECT count(*) FROM (SELECT s.file_path, CAST(r.i - 1 AS INTEGER) AS route_pos, CAST(v.j - 1 AS INTEGER) AS vehicle_pos,
       s.ingestion_timestamp_utc, s.data.hr AS hr,
       s.data.l[r.i].cl AS cl, s.data.l[r.i].c AS c, s.data.l[r.i].sl AS sl, s.data.l[r.i].qv AS qv,
       s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].a AS a, s.data.l[r.i].vs[v.j].ta AS ta,
       s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
FROM position_snapshots s,
     range(1, coalesce(len(s.data.l), 0) + 1) r(i),
     range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL)) - (SELECT count(*) FROM (WITH flat AS (
  SELECT s.file_path, r.i - 1 AS route_pos, v.j - 1 AS vehicle_pos,
         s.data.l[r.i].vs[v.j].p AS p, s.data.l[r.i].vs[v.j].ta AS ta,
         s.data.l[r.i].vs[v.j].px AS px, s.data.l[r.i].vs[v.j].py AS py
  FROM position_snapshots s,
       range(1, coalesce(len(s.data.l), 0) + 1) r(i),
       range(1, coalesce(len(s.data.l[r.i].vs), 0) + 1) v(j)
  WHERE s.corrupt_record IS NULL AND s.data IS NOT NULL AND s.data.l IS NOT NULL
), typed AS (
  SELECT *,
         CASE WHEN regexp_matches(ta, '^\s*\d{4}-\d{2}-\d{2}') THEN try_cast(ta AS TIMESTAMPTZ) END AS ts,
         try_cast(py AS DOUBLE) AS lat, try_cast(px AS DOUBLE) AS lon
  FROM flat
)
SELECT file_path, CAST(route_pos AS INTEGER) AS route_pos, CAST(vehicle_pos AS INTEGER) AS vehicle_pos,
       p, ta, px, py,
       CASE WHEN ts IS NULL THEN 'timestamp_captura'
            WHEN lat IS NULL OR isnan(lat) THEN 'latitude'
            ELSE 'longitude' END AS reason
FROM typed
WHERE ts IS NULL OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon))) - (SELECT count(*) FROM (WITH flat AS (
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
                           ORDER BY file_path, route_pos, vehicle_pos) = 1))
         AS linhas_duplicadas,
       (SELECT count(*) FROM (WITH flat AS (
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
                           ORDER BY file_path, route_pos, vehicle_pos) = 1)) AS linhas_finais
