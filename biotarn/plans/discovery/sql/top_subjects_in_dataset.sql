SELECT subject_id, count(*) AS doc_count, row_number() OVER (ORDER BY count(*) DESC, subject_id)::INTEGER AS bucket_rank
FROM docs
WHERE dataset_filename = '/lake/1_bronze/register_a/extract.tsv' AND subject_id IS NOT NULL
GROUP BY subject_id
QUALIFY bucket_rank <= 500
