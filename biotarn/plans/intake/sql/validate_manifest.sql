SELECT project, dataset, 'unknown_data_type' AS problem, data_type AS detail
FROM listed_datasets WHERE source IS NULL OR source NOT IN ('register', 'olink', 'metabolon')
UNION
SELECT project, dataset, 'no_file_name', NULL FROM manifest WHERE file_name IS NULL
UNION
SELECT project, dataset, 'no_members', NULL FROM listed_datasets
WHERE source IN ('olink', 'metabolon') AND n_members = 0
UNION
SELECT project, dataset, 'no_sample_sets', NULL
FROM listed_datasets WHERE source IN ('olink', 'metabolon') AND coalesce(len(sample_sets), 0) = 0
UNION
SELECT project, dataset, 'incomplete_target', NULL
FROM (SELECT *, unnest(targets) AS t FROM manifest) WHERE t.kind IS NULL OR t.index_file IS NULL OR t.index_id IS NULL
UNION
SELECT project, dataset, 'unknown_age', s.vip_age
FROM (SELECT *, unnest(sample_sets) AS s FROM manifest) WHERE coalesce(s.vip_age, '') NOT IN ('40yrs', '50yrs', '60yrs')
UNION
SELECT project, dataset, 'unknown_template', mapping_template
FROM manifest_targets ANTI JOIN mapping_rules USING (mapping_template) WHERE mapping_template IS NOT NULL
UNION
SELECT project, dataset, 'overruled_template', index_id
FROM manifest_targets QUALIFY mapping_template > min(mapping_template) OVER (PARTITION BY index_id)
UNION
SELECT project, dataset, 'repeated_index_file', index_file FROM manifest_targets GROUP BY ALL HAVING count(*) > 1
