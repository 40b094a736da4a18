-- Clients after registration, merged where names differ in case, accents and blanks at most.
WITH clients AS (
{register_case_clients}
), cases AS (
{register_cases}
), named AS (
  SELECT id, nome, trim(regexp_replace(strip_accents(lower(nome)), '\s+', ' ', 'g')) AS plain FROM clients
), merged AS (
  SELECT id, nome, CASE WHEN plain = '' THEN id ELSE min(id) OVER (PARTITION BY plain) END AS cliente_principal_id FROM named
)
SELECT m.id, m.nome, m.cliente_principal_id, coalesce(h.n, 0) AS qtd_processos
FROM merged m LEFT JOIN (
  SELECT o.cliente_principal_id AS id, count(*) AS n FROM cases c JOIN merged o ON c.cliente_id = o.id GROUP BY ALL
) h USING (id)
