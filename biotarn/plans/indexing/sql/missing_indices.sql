SELECT *, mapping_template IS NOT NULL AS to_create FROM wanted_indices ANTI JOIN index_docs USING (index_name)
