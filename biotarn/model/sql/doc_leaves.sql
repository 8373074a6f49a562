SELECT doc_id, index_name, field, list_order,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'NULL' THEN 'null'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'VARCHAR' THEN if(@date(value ->> '$') IS NULL, 'string', 'date')
           ELSE 'long'
       END AS value_type
FROM doc_nodes
WHERE coalesce(json_type(value), 'NULL') NOT IN ('OBJECT', 'ARRAY')
