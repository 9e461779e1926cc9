-- uses: statement_lines
WITH taken AS (
    SELECT DISTINCT *, year(dt_refer)::INT AS year FROM statement_lines
    WHERE cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL AND cd_conta IS NOT NULL
)
SELECT report, year, cd_conta, count(*) AS line_count, count(DISTINCT cnpj_cia) AS companies,
       count(DISTINCT cnpj_cia) / filers AS company_share
FROM taken
JOIN (SELECT report, year, count(DISTINCT cnpj_cia) AS filers FROM taken GROUP BY ALL)
USING (report, year)
GROUP BY report, year, cd_conta, filers
