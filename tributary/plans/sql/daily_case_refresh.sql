-- Every case, old or newly registered, with the attributes of its newest status.
WITH new_clients AS (
{register_case_clients}
), new_cases AS (
{register_cases}
), new_log AS (
  SELECT processo_id, data_consulta, payload_bruto FROM case_statuses
  UNION ALL
  (WITH court_cases AS (SELECT * FROM new_cases)
   SELECT * FROM (
{log_case_statuses}
  ))
), refreshed AS (
  WITH court_cases AS (SELECT * FROM new_cases), case_statuses AS (SELECT * FROM new_log)
  SELECT * FROM (
{refresh_case_attributes}
  )
)
SELECT r.*, c.nome AS cliente_nome FROM refreshed r LEFT JOIN new_clients c ON c.id = r.cliente_id
