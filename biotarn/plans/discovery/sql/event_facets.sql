WITH buckets AS (
    SELECT field, value ->> '$' AS bucket, count(*) AS doc_count,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, bucket)::INTEGER AS bucket_rank
    FROM doc_fields
    WHERE ends_with(index_name, 'events') AND bucket IS NOT NULL AND field IN (
        'event_type', 'event_setting', 'sample_type', 'sample_freezethaw', 'icd_o', 'subject_id', 'dataset.filename')
    GROUP BY field, bucket
)
SELECT *, sum(if(bucket_rank > 10, doc_count, 0)) OVER (PARTITION BY field)::BIGINT AS other_docs
FROM buckets
QUALIFY bucket_rank <= 10
