-- uses: trusted_share_capital
SELECT cnpj, dt_refer, total_stocks, lag(dt_refer) OVER dates AS previous_date,
       lag(total_stocks) OVER dates AS previous_stocks,
       total_stocks / previous_stocks AS change_ratio
FROM trusted_share_capital
WHERE cnpj IS NOT NULL AND total_stocks > 0
WINDOW dates AS (PARTITION BY cnpj ORDER BY dt_refer)
QUALIFY total_stocks <> previous_stocks
