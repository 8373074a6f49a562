SELECT index_name, '{"index":{"_index":' || to_json(index_name) || '}}' AS action_line,
       regexp_replace(body, '[\r\n]', ' ', 'g') AS document_line
FROM docs
WHERE doc IS NOT NULL
