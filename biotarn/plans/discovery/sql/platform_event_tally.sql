SELECT subject_id, doc ->> '$.event_date' AS event_date,
       coalesce(doc ->> '$.event_setting', doc ->> '$.sample_setting') AS setting,
       count(*) AS n_docs, count(DISTINCT dataset_filename) AS n_datasets
FROM event_docs
WHERE dataset_filename IN (
    SELECT dataset_filename FROM docs
    WHERE index_name = 'datasets' AND (doc ->> '$."dataset.analytics_platform"') = 'Metabolon'
)
GROUP BY 1, 2, 3
