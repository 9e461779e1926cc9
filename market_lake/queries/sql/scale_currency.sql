SELECT * REPLACE (vl_conta * if(escala_moeda = 'MIL', 1000, 1) AS vl_conta) FROM itr_dre
