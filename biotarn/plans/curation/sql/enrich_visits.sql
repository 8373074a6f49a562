SELECT file_path, row_no, subject_id, pat_code, s.height AS ref_height, vip50_weight AS ref_weight,
       vip50_weight / pow(nullif(s.height, 0) / 100, 2) AS ref_bmi
FROM clean_register LEFT JOIN subjects s USING (subject_id)
