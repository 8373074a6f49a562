SELECT dataset_filename, entry.key AS field, entry.value AS value
FROM (SELECT dataset_filename, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS entry FROM current_descriptors)
