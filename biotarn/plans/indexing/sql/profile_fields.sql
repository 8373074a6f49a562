SELECT index_name, field,
       count(*) FILTER (value_type = 'null') AS n_null, count(*) FILTER (value_type = 'date') AS n_date,
       count(*) FILTER (value_type = 'string') AS n_string, count(*) FILTER (value_type = 'long') AS n_long,
       count(*) FILTER (value_type = 'double') AS n_double, count(*) FILTER (value_type = 'boolean') AS n_boolean
FROM doc_leaves
GROUP BY index_name, field
