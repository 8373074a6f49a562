WITH variables AS (
    SELECT dataset_filename, doc ->> '$.id' AS id, doc ->> '$.aliases' AS alias
    FROM docs
    WHERE ends_with(index_name, '--vardict') AND dataset_filename IN (SELECT dataset_filename FROM event_docs)
), fields AS (
    SELECT dataset_filename, field, count(value ->> '$') AS n_filled
    FROM doc_fields
    WHERE ends_with(index_name, 'events') AND NOT starts_with(field, 'dataset.')
    GROUP BY dataset_filename, field
)
SELECT dataset_filename, field AS variable_name,
       CASE WHEN bool_or(id = field) THEN 'documented' WHEN bool_or(alias = field) THEN 'alias_only'
            ELSE 'undocumented' END AS status,
       n_filled
FROM fields JOIN variables USING (dataset_filename)
GROUP BY dataset_filename, field, n_filled
UNION ALL
SELECT v.dataset_filename, id, 'unused', 0
FROM variables v LEFT JOIN fields f ON f.dataset_filename = v.dataset_filename AND field IN (id, alias)
WHERE id IS NOT NULL
GROUP BY v.dataset_filename, id
HAVING count(field) = 0
