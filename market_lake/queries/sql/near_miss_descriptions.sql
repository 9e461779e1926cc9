-- DuckDB counts edits in bytes, so each character is first given a single byte: the rules' accented
-- letters one each, and all others outside printable ASCII one that no rule holds.
-- uses: described_lines, description_rules
SELECT * FROM (
    SELECT conta, d.description,
           levenshtein(
               translate(regexp_replace(d.description, '[^ -~íô]', '#', 'g'), 'íô', 'IO'),
               translate(r.description, 'íô', 'IO')
           )::INT AS distance,
           r.description AS nearest_rule, companies
    FROM (
        SELECT report, description, count(DISTINCT cnpj_cia) AS companies
        FROM described_lines GROUP BY ALL
    ) d
    JOIN description_rules r USING (report)
    QUALIFY row_number() OVER (
        PARTITION BY conta, d.description ORDER BY distance, nearest_rule
    ) = 1
)
WHERE distance BETWEEN 1 AND 5
