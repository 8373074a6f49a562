SELECT doc_id, index_name, subject_id, event_type, dataset_filename
FROM event_docs ANTI JOIN (SELECT subject_id FROM deciding_forms WHERE decision = 'refusal') USING (subject_id)
