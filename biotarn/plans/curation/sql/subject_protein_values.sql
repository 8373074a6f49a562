SELECT file_path, row_no, subject_id, vip_age, case_control, data_id, olink_id, @number(npx) AS npx
FROM clean_proteins JOIN shipped_samples ON source = 'olink' AND bronze_path = file_path AND data_id = sample_id
