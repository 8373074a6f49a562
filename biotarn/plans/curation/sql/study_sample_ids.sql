SELECT vendor, file_path, sample_no, data_id, first_row_no FROM study_samples
