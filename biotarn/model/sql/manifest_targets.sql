SELECT project, dataset, bronze_path, target_no, target.*
FROM (SELECT *, unnest(targets) AS target, generate_subscripts(targets, 1) AS target_no FROM listed_datasets)
WHERE target.kind IS NOT NULL AND target.index_file IS NOT NULL AND target.index_id IS NOT NULL
