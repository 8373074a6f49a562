WITH latest AS (
    SELECT file_path, sample_id, olink_id, last(@number(npx) ORDER BY row_no) AS npx
    FROM clean_proteins
    WHERE olink_id IS NOT NULL AND NOT starts_with(sample_id, 'CONTROL')
    GROUP BY 1, 2, 3
)
SELECT file_path, sample_id, list(olink_id ORDER BY olink_id) AS olink_ids, list(npx ORDER BY olink_id) AS readings,
       count(npx)::INTEGER AS n_readings
FROM (SELECT DISTINCT file_path, sample_id FROM latest)
JOIN (SELECT DISTINCT file_path, olink_id FROM latest) USING (file_path)
LEFT JOIN latest USING (file_path, sample_id, olink_id)
GROUP BY file_path, sample_id
