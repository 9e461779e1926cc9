-- uses: statement_lines
SELECT cnpj, (previous + INTERVAL 3 MONTH)::DATE AS gap_start, filed - 1 AS gap_end,
       (date_diff('month', previous, filed) // 3 - 1)::INT AS missing_quarters
FROM (
    SELECT *, lag(filed) OVER (PARTITION BY cnpj ORDER BY filed) AS previous
    FROM (
        SELECT DISTINCT cnpj_cia AS cnpj, date_trunc('quarter', dt_refer)::DATE AS filed
        FROM statement_lines WHERE cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL
    )
)
WHERE missing_quarters >= 2
