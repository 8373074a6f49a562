SELECT platform, year(event_date)::INTEGER AS event_year, sex, count(*) AS n_events,
       count(DISTINCT subject_id) AS n_subjects, count(DISTINCT dataset_filename) AS n_datasets
FROM event_docs JOIN current_descriptors USING (dataset_filename) LEFT JOIN subjects USING (subject_id)
WHERE event_type = 'sample'
GROUP BY ALL
