SELECT file_path, row_no, column_name,
       CASE
           WHEN cell IS NULL THEN if(column_name IN ('subject_id', 'pat_code', 'pdatum'), 'missing', NULL)
           WHEN is_measure AND @number(cell) IS NULL THEN 'unparsable'
           WHEN column_name IN ('pdatum', 'q_date') AND @date(cell) IS NULL THEN 'unparsable'
           WHEN column_name = 'sambo' AND @int(cell) IS NULL THEN 'unparsable'
           WHEN column_name = 'subject_id' AND cell NOT IN (SELECT subject_id FROM subjects) THEN 'unknown_subject'
           WHEN column_name = 'pat_code' AND row_no > min(row_no) OVER (PARTITION BY file_path, column_name, cell)
               THEN 'repeated_code'
       END AS problem,
       raw_value
FROM register_cells
QUALIFY problem IS NOT NULL
