-- Every top-level key of every document.
SELECT doc_id, index_name, dataset_filename, entry.key AS field, entry.value AS value
FROM (SELECT doc_id, index_name, dataset_filename, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS entry FROM docs)
