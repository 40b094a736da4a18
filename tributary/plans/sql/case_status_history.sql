-- Per known case, the size and quality of its status log.
SELECT processo_id, count(*) AS qtd_status, min(data_consulta) AS primeira_consulta,
       max(data_consulta) AS ultima_consulta,
       count(*) FILTER (WHERE payload_bruto IS NULL) AS qtd_sem_payload,
       count(*) FILTER (WHERE payload_bruto IS NOT NULL
                          AND NOT CASE WHEN json_valid(payload_bruto)
                                       THEN json_type(CAST(payload_bruto AS JSON)) = 'OBJECT' ELSE false END)
         AS qtd_payload_invalido
FROM case_statuses
WHERE processo_id IN (SELECT id FROM court_cases)
GROUP BY processo_id
