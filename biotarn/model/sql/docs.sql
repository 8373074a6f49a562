-- The indexed documents; doc is null unless the body is a JSON object.
SELECT *, doc ->> '$."dataset.filename"' AS dataset_filename, doc ->> '$.subject_id' AS subject_id
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM index_docs
)
