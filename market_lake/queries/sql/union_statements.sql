-- uses: statement_lines
SELECT * EXCLUDE (amount) FROM statement_lines
