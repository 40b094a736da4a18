-- Pings with another bus of the route within a minute and 200 metres, per route, direction and UTC hour.
WITH silver AS (
{build_silver_pings}
), pings AS (
  SELECT codigo_linha, sentido, prefixo_veiculo, epoch_us(timestamp_captura) AS t, latitude, longitude,
         date_trunc('hour', timestamp_captura) AS data_hora
  FROM silver
  WHERE prefixo_veiculo IS NOT NULL AND codigo_linha IS NOT NULL AND sentido IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT DISTINCT a.prefixo_veiculo, a.t
  FROM pings a JOIN pings b ON a.codigo_linha = b.codigo_linha AND a.sentido = b.sentido
   AND a.prefixo_veiculo <> b.prefixo_veiculo AND abs(a.t - b.t) <= 60000000
   AND 2 * 6371000 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 200
)
SELECT codigo_linha, sentido, data_hora, count(*) AS qtd_capturas, count(near.t) AS qtd_agrupadas,
       100.0 * count(near.t) / count(*) AS percentual_agrupado
FROM pings LEFT JOIN near USING (prefixo_veiculo, t) GROUP BY ALL
