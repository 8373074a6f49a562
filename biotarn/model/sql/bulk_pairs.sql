SELECT *,
       CASE WHEN index_name IS NULL THEN 'bad_action' WHEN doc IS NULL THEN 'bad_document' ELSE 'loaded' END AS status
FROM (
    SELECT file_path, pair_no, body,
           (CASE WHEN json_valid(action) THEN action END) ->> '$.index._index' AS index_name,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (
        SELECT file_path, (line_no + 1) // 2 AS pair_no,
               max(line_text) FILTER (line_no % 2 = 1) AS action, max(line_text) FILTER (line_no % 2 = 0) AS body
        FROM bulk_lines
        WHERE regexp_matches(file_path, 'index_[^/]*$')
        GROUP BY ALL
    )
)
