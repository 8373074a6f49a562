WITH names AS (
    SELECT file_path, cell['CHEM_ID'] AS column_name, first(cell['CHEMICAL_NAME'] ORDER BY row_no) AS chemical_name
    FROM sheet_records
    WHERE sheet = 'Chemical Annotation'
    GROUP BY 1, 2
)
SELECT file_path, sheet, row_no, column_name AS chem_id, r.cell['PARENT_SAMPLE_NAME'] AS sample_name,
       @number(c.cell) AS reading, chemical_name
FROM sheet_cells c JOIN sheet_records r USING (file_path, sheet, row_no) LEFT JOIN names USING (file_path, column_name)
WHERE sheet IN ('Peak Area Data', 'Batch-normalized Data', 'Batch-norm Imputed Data')
  AND column_name <> 'PARENT_SAMPLE_NAME'
