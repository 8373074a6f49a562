SELECT index_id AS index_name, count(*) AS n_targets, min(mapping_template) AS mapping_template
FROM manifest_targets
GROUP BY index_id
