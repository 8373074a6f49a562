SELECT '/lake/1_bronze/x2*' AS search_text, doc_id, index_name, dataset_filename
FROM docs
WHERE starts_with(dataset_filename, '/lake/1_bronze/x2')
UNION
SELECT 'insul*', doc_id, index_name, dataset_filename
FROM (
    SELECT *, unnest(@tokens(value ->> '$.abstract')) AS word
    FROM doc_fields
    WHERE regexp_full_match(field, 'publicaitons[.][0-9]+')
)
WHERE starts_with(word, 'insul')
