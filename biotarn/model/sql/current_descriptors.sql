SELECT doc_id, dataset_filename, doc, doc ->> '$."dataset.analytics_platform"' AS platform
FROM docs
WHERE index_name = 'datasets' AND dataset_filename IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY dataset_filename)
