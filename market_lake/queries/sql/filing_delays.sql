-- uses: statement_lines
SELECT cnpj_cia AS cnpj, dt_refer, min(dt_receb) AS first_received, max(dt_receb) AS last_received,
       max(versao) AS last_versao, min(dt_receb - dt_refer)::INT AS days_to_file,
       days_to_file > 45 AS is_late
FROM statement_lines
WHERE cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL AND dt_receb IS NOT NULL
GROUP BY cnpj_cia, dt_refer
