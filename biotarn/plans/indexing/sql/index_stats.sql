SELECT index_name, n_targets IS NOT NULL AS in_manifest, count(doc_id) AS n_docs,
       count(DISTINCT dataset_filename) AS n_datasets, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       max(loaded_at) AS last_loaded_at
FROM docs FULL JOIN wanted_indices USING (index_name)
GROUP BY 1, 2
