SELECT '*' || suffix AS view_pattern, field,
       CASE json_type(value)
           WHEN 'VARCHAR' THEN if(@date(value ->> '$') IS NULL, 'string', 'date')
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'list'
           WHEN 'OBJECT' THEN 'object'
           ELSE 'number'
       END AS value_type,
       count(DISTINCT index_name) AS n_indices, count(*) AS n_docs, min(index_name) AS first_index
FROM doc_fields JOIN (VALUES ('events'), ('--analytes'), ('--vardict')) AS suffixes (suffix)
    ON ends_with(index_name, suffix)
WHERE json_type(value) <> 'NULL'
GROUP BY suffix, field, value_type
QUALIFY count(*) OVER (PARTITION BY suffix, field) > 1
