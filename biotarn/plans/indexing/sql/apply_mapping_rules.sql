WITH detected AS (
    SELECT index_name, field, first(value_type ORDER BY doc_id, list_order) AS detected_type
    FROM doc_leaves
    WHERE value_type <> 'null'
    GROUP BY index_name, field
)
SELECT index_name, field, detected_type, w.mapping_template, rule_no,
       coalesce(r.field_type, CASE detected_type WHEN 'string' THEN 'text+keyword' WHEN 'double' THEN 'float' END,
                detected_type) AS field_type
FROM detected
LEFT JOIN wanted_indices w USING (index_name)
LEFT JOIN mapping_rules r ON r.mapping_template = w.mapping_template AND match_type = detected_type
    AND (path_regex IS NULL OR regexp_full_match(field, path_regex))
QUALIFY row_number() OVER (PARTITION BY index_name, field ORDER BY rule_no) = 1
