SELECT dataset_filename, count(*) AS doc_count, count(DISTINCT index_name) AS n_indices
FROM docs
WHERE dataset_filename IS NOT NULL
GROUP BY ALL
