SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY row_no) AS row_pos, * EXCLUDE (file_path, row_no)
FROM clean_proteins
