-- Area of each case: that of the keyword of the smallest priority found in its class name.
SELECT c.id, c.numero_processo, c.classe_nome,
       CASE WHEN c.classe_nome IS NOT NULL THEN coalesce((
         SELECT arg_min(trim(k.area), (k.prioridade, trim(k.palavra_chave))) FROM area_keywords k
         WHERE trim(k.palavra_chave) <> '' AND trim(k.area) <> ''
           AND contains(lower(c.classe_nome), lower(trim(k.palavra_chave)))), 'Outros') END AS area
FROM ({refresh_case_attributes}) c
