SELECT * FROM listed_datasets
WHERE source = 'register' AND bronze_path IN (SELECT file_path FROM register_rows)
   OR source = 'olink' AND bronze_path IN (SELECT file_path FROM protein_rows)
   OR source = 'metabolon' AND bronze_path IN (SELECT file_path FROM sheet_rows)
