-- The recursion written out: the first squared return has weight 1 and each later one 0.06, and all
-- fade by 0.94 per step.
-- uses: counted_returns
SELECT stock, trade_date, sqrt(252 * variance) AS volatility,
       daily_return / nullif(sqrt(lag(variance) OVER (PARTITION BY stock ORDER BY step)), 0)
           AS shock
FROM (
    SELECT *, pow(0.94, step) * sum(if(step = 1, 1, 0.06) * daily_return ** 2 / pow(0.94, step))
                  OVER (PARTITION BY stock ORDER BY step) AS variance
    FROM (
        SELECT *, row_number() OVER (PARTITION BY stock ORDER BY trade_date) AS step
        FROM counted_returns
    )
)
