-- The stream must end where the batch job does.
-- uses: trusted_tickers
SELECT * FROM trusted_tickers
