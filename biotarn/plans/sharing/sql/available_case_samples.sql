SELECT platform, e.doc ->> '$.icd_o' AS icd_o, count(DISTINCT dataset_filename) AS n_datasets,
       count(DISTINCT subject_id) AS n_subjects,
       count(DISTINCT (dataset_filename, e.doc ->> '$.data_id'))
           FILTER ((e.doc ->> '$.data_id') IS NOT NULL) AS n_samples
FROM event_docs e JOIN current_descriptors d USING (dataset_filename)
WHERE ((d.doc ->> '$."dataset.embargo"') IS NULL OR @date(d.doc ->> '$."dataset.embargo"') <= DATE '2025-01-01')
  AND (e.doc ->> '$.case_control') = 'case' AND subject_id IS NOT NULL
  AND subject_id NOT IN (SELECT subject_id FROM deciding_forms WHERE decision = 'refusal')
GROUP BY 1, 2
