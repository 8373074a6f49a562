WITH files AS (
    SELECT file_path, vendor, count(sample_no) AS n_found
    FROM (SELECT file_path, 'olink' AS vendor FROM protein_rows UNION SELECT file_path, 'metabolon' FROM sheet_rows)
    LEFT JOIN study_samples USING (file_path, vendor)
    GROUP BY file_path, vendor
)
SELECT file_path, vendor, n_found, n_samples AS n_expected,
       CASE
           WHEN n_samples IS NULL THEN 'unlisted'
           WHEN source IS DISTINCT FROM vendor THEN 'wrong_vendor'
           WHEN n_found < n_samples THEN 'short'
           WHEN n_found > n_samples THEN 'surplus'
           ELSE 'ok'
       END AS status
FROM files LEFT JOIN listed_datasets ON bronze_path = file_path
