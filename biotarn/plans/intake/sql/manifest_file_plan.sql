SELECT project, dataset, if(source IN ('olink', 'metabolon'), source, NULL) AS vendor, bronze_path,
       '/lake/1_bronze/' || folder || '/doc/' || regexp_replace(file_name, '[.].+$', '.DOCX', 's') AS report_path,
       '/lake/2_silver/' || folder || '/meta_file_' || tail || '.yaml' AS descriptor_path,
       '/lake/2_silver/' || folder || '/meta_event_' || tail || '.tsv' AS events_path,
       '/lake/2_silver/' || folder || '/meta_analytes_' || tail || '.tsv' AS analytes_path,
       n_samples
FROM (SELECT *, project || '/' || dataset AS folder, dataset || '_' || data_type AS tail FROM listed_datasets)
WHERE dataset IS NOT NULL
