WITH criteria AS (
    SELECT subject_id, dataset_filename, lower(doc ->> '$."dataset.datatype"') AS vendor, doc ->> '$.case_control' AS label
    FROM event_docs
    WHERE subject_id IS NOT NULL
)
SELECT subject_id, count(*) AS n_docs, count(DISTINCT dataset_filename) AS n_datasets
FROM criteria
WHERE vendor IN ('metabolon', 'olink')
  AND subject_id NOT IN (SELECT subject_id FROM criteria WHERE label = 'case')
GROUP BY subject_id
HAVING count(DISTINCT vendor) = 2
