WITH RECURSIVE held AS (
    SELECT cnpj_cia AS cnpj, 'code ' || cd_cvm AS mark FROM itr_bpa WHERE cnpj_cia IS NOT NULL
    UNION
    SELECT cnpj_companhia,
           nullif(regexp_extract(upper(codigo_negociacao), '^ *([A-Z]{4}[0-9]{1,2}) *$', 1), '')
    FROM fca_securities WHERE cnpj_companhia IS NOT NULL
), reached(cnpj, other) AS (
    SELECT cnpj, cnpj FROM held
    UNION
    SELECT r.cnpj, b.cnpj
    FROM reached r JOIN held a ON a.cnpj = r.other JOIN held b ON b.mark = a.mark
)
SELECT cnpj, min(other) AS lineage, count(*) AS members FROM reached GROUP BY cnpj
