WITH sized AS (SELECT *, count(*) OVER (PARTITION BY dataset_filename) AS n FROM memberships)
SELECT a.dataset_filename AS dataset_a, b.dataset_filename AS dataset_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.subject_id = b.subject_id AND a.dataset_filename < b.dataset_filename
GROUP BY 1, 2, 3, 4
