-- Calendar dimension of the observed ledger weeks.
SELECT row_number() OVER (ORDER BY semana_referencia) AS tempo_key, semana_referencia,
       CAST(year(semana_referencia) AS INTEGER) AS ano, CAST(quarter(semana_referencia) AS INTEGER) AS trimestre,
       CAST(month(semana_referencia) AS INTEGER) AS mes, rpad(monthname(semana_referencia), 9, ' ') AS mes_nome,
       CAST(week(semana_referencia) AS INTEGER) AS semana_numero,
       CAST(semana_referencia - CAST(dayofweek(semana_referencia) AS INTEGER) AS DATE) AS dia_inicio_semana,
       CAST(semana_referencia - CAST(dayofweek(semana_referencia) AS INTEGER) + 6 AS DATE) AS dia_fim_semana,
       TIMESTAMP '2026-07-01 00:00:00' AS createdt, TIMESTAMP '2026-07-01 00:00:00' AS changedtm
FROM (SELECT DISTINCT semana_referencia FROM stock_movements WHERE semana_referencia IS NOT NULL)