SELECT dataset_filename, len(list_intersect(@tokens(dataset_filename), @tokens('X2/data_1')))::INTEGER AS n_tokens,
       count(*) AS doc_count, count(DISTINCT subject_id) AS n_subjects
FROM docs
GROUP BY dataset_filename
HAVING n_tokens > 0
