WITH led AS (
    SELECT DISTINCT dataset_filename, if(field = 'PI.name', value ->> '$', value ->> '$.name') AS pi_name
    FROM descriptor_fields
    WHERE regexp_full_match(field, 'PI[.](name|[0-9]+)') AND pi_name IS NOT NULL
), facts AS (
    SELECT dataset_filename, value ->> '$.pmid' AS pmid
    FROM descriptor_fields
    WHERE regexp_full_match(field, 'publicaitons[.][0-9]+')
    UNION ALL BY NAME
    SELECT dataset_filename, subject_id FROM event_docs
)
SELECT pi_name, count(DISTINCT dataset_filename) AS n_datasets, count(DISTINCT pmid) AS n_publications,
       count(DISTINCT subject_id) AS n_subjects
FROM led LEFT JOIN facts USING (dataset_filename)
GROUP BY pi_name
