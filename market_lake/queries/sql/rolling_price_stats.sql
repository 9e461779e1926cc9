-- uses: valid_bars
SELECT stock, trade_date, adjusted_close,
       CASE WHEN count(*) OVER days >= 20
            THEN avg(adjusted_close) OVER (days ROWS 19 PRECEDING) END AS mean_20,
       CASE WHEN count(*) OVER days >= 200
            THEN avg(adjusted_close) OVER (days ROWS 199 PRECEDING) END AS mean_200,
       max(adjusted_close) OVER (days RANGE INTERVAL 364 DAY PRECEDING) AS high_52w,
       min(adjusted_close) OVER (days RANGE INTERVAL 364 DAY PRECEDING) AS low_52w
FROM valid_bars
WINDOW days AS (PARTITION BY stock ORDER BY trade_date)
