-- The three quarterly statements as filed, with each amount also in currency units.
SELECT *, CASE WHEN escala_moeda = 'MIL' THEN vl_conta * 1000 ELSE vl_conta END AS amount
FROM (
    SELECT 'bpa' AS report, * FROM itr_bpa
    UNION ALL BY NAME SELECT 'bpp' AS report, * FROM itr_bpp
    UNION ALL BY NAME SELECT 'dre' AS report, * FROM itr_dre
)
