-- uses: trusted_accounts
SELECT p.report, p.cnpj, p.dt_refer, p.cd_conta, p.vl_conta, count(*) AS children,
       sum(c.vl_conta) AS children_sum, abs(p.vl_conta - sum(c.vl_conta)) <= 1 AS agrees
FROM trusted_accounts p
JOIN trusted_accounts c
  ON c.report = p.report AND c.cnpj = p.cnpj AND c.dt_refer = p.dt_refer
 AND contains(c.cd_conta, '.') AND regexp_replace(c.cd_conta, '\.[^.]*$', '') = p.cd_conta
GROUP BY p.report, p.cnpj, p.dt_refer, p.cd_conta, p.vl_conta
