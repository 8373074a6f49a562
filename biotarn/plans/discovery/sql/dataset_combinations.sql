SELECT datasets, len(datasets)::INTEGER AS n_datasets, count(*) AS n_subjects
FROM (SELECT list(dataset_filename ORDER BY dataset_filename) AS datasets FROM memberships GROUP BY subject_id)
GROUP BY datasets
