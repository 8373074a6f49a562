SELECT dataset_filename, subject_id, count(*) AS doc_count
FROM docs
WHERE dataset_filename IS NOT NULL AND subject_id IS NOT NULL
GROUP BY ALL
