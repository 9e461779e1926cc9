-- uses: trusted_accounts
SELECT *, CASE WHEN total_assets > previous_assets THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT cnpj, dt_refer, vl_conta AS total_assets, lag(vl_conta) OVER dates AS previous_assets,
           lead(vl_conta) OVER dates AS next_assets
    FROM trusted_accounts
    WHERE report = 'bpa' AND cd_conta = '1' AND cnpj IS NOT NULL AND dt_refer IS NOT NULL
      AND vl_conta > 0
    WINDOW dates AS (PARTITION BY cnpj ORDER BY dt_refer)
)
WHERE (total_assets > 100 * previous_assets AND total_assets > 100 * next_assets)
   OR (100 * total_assets < previous_assets AND 100 * total_assets < next_assets)
