-- uses: join_share_counts
SELECT * REPLACE (
    last_value(total_stocks IGNORE NULLS) OVER (
        PARTITION BY cnpj ORDER BY dt_refer NULLS FIRST, cd_cvm NULLS FIRST
    ) AS total_stocks
)
FROM join_share_counts
