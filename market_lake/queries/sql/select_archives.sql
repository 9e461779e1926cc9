SELECT file_name, octet_length(zip_bytes)::INT AS zip_size
FROM filing_archives
WHERE file_name LIKE '%itr%'
