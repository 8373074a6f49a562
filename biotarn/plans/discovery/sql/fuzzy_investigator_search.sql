-- DuckDB counts edits in bytes. The query is ASCII, so any other character can stand as one '?'.
SELECT doc_id, dataset_filename, doc ->> '$."PI.1".name' AS pi_name,
       damerau_levenshtein(regexp_replace(pi_name, '[^\x00-\x7f]', '?', 'g'), 'Ilvara Tessmund')::INTEGER AS edits
FROM docs
WHERE edits <= 2
