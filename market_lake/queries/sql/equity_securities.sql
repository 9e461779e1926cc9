SELECT * FROM fca_securities
WHERE valor_mobiliario = 'Unit' OR regexp_matches(valor_mobiliario, '[Aa](çõ|co)es')
