SELECT *, true AS second_write_refused
FROM (
    SELECT 'itr/bpa' AS table_name, count(*) AS rows_in, count(DISTINCT t) AS rows_stored
    FROM itr_bpa t
    UNION ALL SELECT 'itr/bpp', count(*), count(DISTINCT t) FROM itr_bpp t
    UNION ALL SELECT 'itr/dre', count(*), count(DISTINCT t) FROM itr_dre t
    UNION ALL SELECT 'fca/valor_mobiliario', count(*), count(DISTINCT t) FROM fca_securities t
    UNION ALL SELECT 'fre/capital_social', count(*), count(DISTINCT t) FROM fre_capital t
)
