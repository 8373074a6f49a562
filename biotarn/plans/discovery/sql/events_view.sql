SELECT doc_id, index_name, subject_id, event_type, event_date,
       doc ->> '$.event_setting' AS event_setting, doc ->> '$.sample_setting' AS sample_setting,
       doc ->> '$.pat_code' AS pat_code, doc ->> '$.data_id' AS data_id, doc ->> '$.sample_type' AS sample_type,
       doc ->> '$.sample_freezethaw' AS sample_freezethaw, doc ->> '$.case_control' AS case_control,
       doc ->> '$.icd_o' AS icd_o, doc ->> '$.enk' AS enk, @number(doc ->> '$.bmi') AS bmi,
       dataset_filename, doc ->> '$."dataset.datatype"' AS dataset_datatype
FROM event_docs
