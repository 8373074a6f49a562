WITH files AS (
    SELECT file_path, nullif(regexp_extract(file_path, '^/lake/3_gold/([^/]+)/', 1), '') AS project,
           nullif(regexp_extract(file_path, '^/lake/3_gold/[^/]+/(.+)/', 1), '') AS dataset,
           max(index_name) FILTER (pair_no = 1) AS index_name
    FROM bulk_pairs
    GROUP BY file_path
)
SELECT f.*, t.kind, t.mapping_template,
       CASE
           WHEN f.index_name IS NULL THEN 'bad_action'
           WHEN m.project IS NULL THEN 'no_dataset'
           WHEN t.kind IS NULL THEN 'no_target'
           WHEN t.mapping_template IS NULL THEN 'default_mapping'
           ELSE 'ok'
       END AS status
FROM files f
LEFT JOIN manifest m ON m.project = f.project AND m.dataset IS NOT DISTINCT FROM f.dataset
LEFT JOIN manifest_targets t
    ON t.project = f.project AND t.dataset IS NOT DISTINCT FROM f.dataset AND t.index_id = f.index_name
QUALIFY row_number() OVER (PARTITION BY f.file_path ORDER BY t.target_no) = 1
