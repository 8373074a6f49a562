SELECT doc_id, index_name, subject_id, doc ->> '$.icd_o' AS icd_o, doc ->> '$.data_id' AS data_id, dataset_filename
FROM docs
WHERE (doc ->> '$.event_type') = 'sample' AND (doc ->> '$.case_control') = 'case'
