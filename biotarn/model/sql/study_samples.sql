SELECT vendor, file_path, row_number() OVER (PARTITION BY vendor, file_path ORDER BY first_row_no) AS sample_no,
       data_id, first_row_no
FROM (
    SELECT 'olink' AS vendor, file_path, sample_id AS data_id, min(row_no) AS first_row_no
    FROM clean_proteins
    WHERE NOT starts_with(sample_id, 'CONTROL')
    GROUP BY file_path, sample_id
    UNION ALL
    SELECT 'metabolon', file_path, cell['PARENT_SAMPLE_NAME'], row_no
    FROM sheet_records
    WHERE sheet = 'Sample Meta Data' AND contains(cell['GROUP_NAME'], 'Block')
)
