WITH measured AS (
    SELECT DISTINCT dataset_filename, if((doc ->> '$.CHEM_ID') IS NULL, 'protein', 'metabolite') AS analyte_kind,
           coalesce(doc ->> '$.CHEM_ID', doc ->> '$.OlinkID') AS analyte_id
    FROM docs
    WHERE ends_with(index_name, '--analytes') AND dataset_filename IS NOT NULL AND analyte_id IS NOT NULL
)
SELECT analyte_kind, analyte_id, count(DISTINCT dataset_filename) AS n_datasets,
       count(DISTINCT subject_id) AS n_subjects
FROM measured LEFT JOIN event_docs USING (dataset_filename)
GROUP BY ALL
