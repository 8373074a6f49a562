SELECT subject_id, event_date, count(DISTINCT dataset_filename) AS n_datasets,
       list_sort(list_distinct(list(lower(doc ->> '$."dataset.datatype"')))) AS vendors,
       max(@int(doc ->> '$.sample_freezethaw')) AS max_freezethaw,
       list_has_all(list(doc ->> '$.case_control'), ['case', 'control']) AS label_conflict
FROM event_docs
WHERE event_type = 'sample' AND subject_id IS NOT NULL AND dataset_filename IS NOT NULL AND event_date IS NOT NULL
GROUP BY subject_id, event_date
HAVING n_datasets > 1
