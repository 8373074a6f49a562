SELECT dataset_filename, coalesce(dataset_filename IN (SELECT bronze_path FROM listed_datasets), false) AS in_manifest,
       count(*) FILTER (index_name = 'datasets') AS n_descriptors, count(*) FILTER (is_event) AS n_events,
       count(*) FILTER (ends_with(index_name, '--analytes')) AS n_analytes,
       count(*) FILTER (is_event AND subject_id IS NULL) AS n_without_subject,
       count(DISTINCT subject_id) FILTER (is_event AND NOT is_known) AS n_unknown_subjects,
       count(*) - count(DISTINCT (index_name, body)) AS n_extra_copies
FROM (
    SELECT *, ends_with(index_name, 'events') AS is_event, subject_id IN (SELECT subject_id FROM subjects) AS is_known
    FROM docs
)
GROUP BY dataset_filename
