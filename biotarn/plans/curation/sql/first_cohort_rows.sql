SELECT file_path, delproj, row_number() OVER (PARTITION BY file_path, delproj ORDER BY row_no)::INTEGER AS cohort_pos,
       row_no, subject_id, pat_code, @date(pdatum) AS pdatum
FROM clean_register
WHERE delproj IN ('VIP', 'MO', 'MA')
QUALIFY cohort_pos <= 5
