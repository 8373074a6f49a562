WITH RECURSIVE sized AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_filename) AS n FROM memberships
), links AS MATERIALIZED (
    SELECT x.dataset_filename AS a, y.dataset_filename AS b
    FROM sized x JOIN sized y USING (subject_id)
    GROUP BY a, b, x.n, y.n
    HAVING 2 * count(*) >= x.n + y.n - count(*)
), reached AS (
    SELECT dataset_filename, dataset_filename AS other FROM sized
    UNION
    SELECT dataset_filename, b FROM reached JOIN links ON a = other
), families AS (
    SELECT dataset_filename, min(other) AS family_id, count(*) AS n_datasets FROM reached GROUP BY dataset_filename
)
SELECT dataset_filename, family_id, n_datasets, n_subjects
FROM families JOIN (
    SELECT family_id, count(DISTINCT subject_id) AS n_subjects FROM families JOIN sized USING (dataset_filename)
    GROUP BY ALL
) USING (family_id)
