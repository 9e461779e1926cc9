-- The stream must end where the batch job does.
-- uses: consolidated_indicators
SELECT * FROM consolidated_indicators
