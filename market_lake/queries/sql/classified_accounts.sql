-- uses: classify_by_code, classify_by_description
SELECT * FROM classify_by_code UNION ALL SELECT * FROM classify_by_description
