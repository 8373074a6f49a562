SELECT value ->> '$' AS term, count(DISTINCT dataset_filename) AS n_datasets, count(DISTINCT subject_id) AS n_subjects
FROM descriptor_fields LEFT JOIN event_docs USING (dataset_filename)
WHERE regexp_full_match(field, 'subject_terms[0-9]*') AND term IS NOT NULL
GROUP BY term
