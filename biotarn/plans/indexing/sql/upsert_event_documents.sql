WITH versions AS (
    SELECT *, doc ->> '$."dataset.filename"' AS dataset_filename,
           coalesce(doc ->> '$.pat_code', doc ->> '$.data_id') AS event_key
    FROM (
        SELECT false AS incoming, index_name, body, doc, NULL AS file_path, doc_id AS place FROM docs
        UNION ALL
        SELECT true, index_name, body, doc, file_path, pair_no FROM bulk_pairs WHERE status = 'loaded'
    )
    WHERE ends_with(index_name, 'events') AND dataset_filename IS NOT NULL AND event_key IS NOT NULL
)
SELECT index_name, dataset_filename, event_key, doc ->> '$.subject_id' AS subject_id, body,
       CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER same_key THEN 'inserted'
           ELSE 'replaced' END AS outcome
FROM versions
WINDOW same_key AS (PARTITION BY index_name, dataset_filename, event_key)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, file_path DESC, place DESC) = 1
