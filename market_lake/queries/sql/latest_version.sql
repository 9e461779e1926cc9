SELECT * EXCLUDE (dt_receb) FROM itr_bpa
WHERE versao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj_cia, dt_refer, cd_conta
    ORDER BY versao DESC, cd_cvm NULLS LAST, ds_conta NULLS LAST, escala_moeda NULLS LAST,
             vl_conta NULLS LAST
) = 1
