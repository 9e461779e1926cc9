SELECT *,
       (SELECT count(DISTINCT trade_date) FROM price_bars
        WHERE trade_date BETWEEN t.first_date AND t.last_date) - bars AS missing_days
FROM (
    SELECT stock, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(DISTINCT trade_date) AS bars,
           count(*) - count(DISTINCT trade_date) AS repeated_rows,
           count(DISTINCT trade_date) FILTER (
               open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
               OR adjusted_close <= 0
           ) AS nonpositive_bars,
           count(DISTINCT trade_date) FILTER (
               open_price NOT BETWEEN low_price AND high_price
               OR close_price NOT BETWEEN low_price AND high_price
           ) AS range_errors,
           count(DISTINCT trade_date) FILTER (volume <= 0) AS no_volume_bars
    FROM price_bars
    GROUP BY stock
) t
