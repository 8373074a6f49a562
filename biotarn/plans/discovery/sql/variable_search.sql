SELECT index_name, dataset_filename, doc ->> '$.id' AS variable_id, list_sort(list(DISTINCT field)) AS matched_fields
FROM (SELECT *, unnest(['id', 'label', 'aliases']) AS field FROM docs WHERE ends_with(index_name, '--vardict'))
WHERE list_has_any(@tokens(doc ->> field), ['fasting', 'kroppshöjd'])
GROUP BY 1, 2, 3
