-- Speed per route and UTC hour over legs between consecutive pings of a vehicle.
WITH pings AS (
{build_silver_pings}
), legs AS (
  SELECT *, lead(timestamp_captura) OVER w AS t2, lead(codigo_linha) OVER w AS linha2,
         lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2
  FROM pings WHERE prefixo_veiculo IS NOT NULL
  WINDOW w AS (PARTITION BY prefixo_veiculo ORDER BY timestamp_captura)
), counted AS (
  SELECT codigo_linha, date_trunc('hour', timestamp_captura) AS data_hora,
         (epoch_us(t2) - epoch_us(timestamp_captura)) / 1e6 AS seconds,
         2 * 6371 * asin(sqrt(pow(sin(radians(lat2 - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin(radians(lon2 - longitude) / 2), 2))) AS km
  FROM legs
  WHERE codigo_linha = linha2 AND epoch_us(t2) - epoch_us(timestamp_captura) <= 900000000
    AND latitude BETWEEN -90 AND 90 AND lat2 BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND lon2 BETWEEN -180 AND 180
)
SELECT codigo_linha, data_hora, count(*) AS qtd_trechos, sum(km) AS distancia_km,
       sum(km) / (sum(seconds) / 3600) AS velocidade_media_kmh
FROM counted GROUP BY ALL
