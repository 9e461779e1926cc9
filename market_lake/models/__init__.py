"""Statistical models of filings and returns, trained and applied on Spark."""
