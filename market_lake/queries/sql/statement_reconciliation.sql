-- uses: statement_lines, refined_accounts
WITH judged AS (
    SELECT report, cnpj_cia AS cnpj, dt_refer, copies, CASE
        WHEN first_value(versao) OVER figure IS NULL
          OR (report = 'dre' AND first_value(dt_ini_exerc) OVER figure IS NULL) THEN 'unranked'
        WHEN dt_ini_exerc IS DISTINCT FROM first_value(dt_ini_exerc) OVER figure THEN 'period'
        WHEN versao IS DISTINCT FROM first_value(versao) OVER figure THEN 'version'
        WHEN row_number() OVER figure > 1 THEN 'tie'
        ELSE 'trusted' END AS outcome
    FROM (SELECT *, count(*) AS copies FROM statement_lines GROUP BY ALL)
    WINDOW figure AS (
        PARTITION BY report, cnpj_cia, dt_refer, cd_conta
        ORDER BY dt_ini_exerc DESC NULLS LAST, versao DESC NULLS LAST
    )
)
SELECT report, cnpj, dt_refer, sum(copies)::BIGINT AS raw_rows,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (outcome = 'unranked') AS unranked_rows,
       count(*) FILTER (outcome = 'period') AS other_period_rows,
       count(*) FILTER (outcome = 'version') AS superseded_rows,
       count(*) FILTER (outcome = 'tie') AS tie_loser_rows,
       count(*) FILTER (outcome = 'trusted') AS trusted_rows,
       coalesce(max(refined), 0) AS refined_rows
FROM judged
LEFT JOIN (
    SELECT report AS r, cnpj AS c, dt_refer AS d, count(*) AS refined FROM refined_accounts GROUP BY ALL
) ON r = report AND c = cnpj AND d IS NOT DISTINCT FROM dt_refer
GROUP BY ALL
