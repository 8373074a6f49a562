SELECT view_pattern, count(DISTINCT index_name) AS n_indices, count(doc_id) AS n_docs,
       count(DISTINCT dataset_filename) AS n_datasets, count(DISTINCT subject_id) AS n_subjects
FROM (VALUES ('*events'), ('*--sample--events'), ('*--questionnaire--events'), ('datasets'), ('*--analytes'),
             ('*--vardict')) AS patterns (view_pattern)
LEFT JOIN docs ON index_name LIKE replace(view_pattern, '*', '%')
GROUP BY view_pattern
