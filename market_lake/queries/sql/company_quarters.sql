-- One indicator row per company and calendar quarter.
-- uses: consolidated_indicators
SELECT *, year(dt_refer)::INT AS year, quarter(dt_refer)::INT AS quarter
FROM consolidated_indicators
WHERE cnpj IS NOT NULL AND dt_refer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj, year(dt_refer), quarter(dt_refer) ORDER BY dt_refer DESC,
    cd_cvm DESC NULLS LAST
) = 1
