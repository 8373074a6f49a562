SELECT DISTINCT dataset_filename, subject_id
FROM docs
WHERE dataset_filename IS NOT NULL AND subject_id IS NOT NULL
