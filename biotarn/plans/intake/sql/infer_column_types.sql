SELECT file_path, sheet, column_name, count(cell) AS n_values,
       CASE count(cell)
           WHEN 0 THEN 'empty'
           WHEN count(@long(cell)) THEN 'long'
           WHEN count(@number(cell)) THEN 'double'
           WHEN count(@date(cell)) THEN 'date'
           ELSE 'string'
       END AS inferred_type
FROM sheet_columns LEFT JOIN sheet_cells USING (file_path, sheet, column_name)
GROUP BY file_path, sheet, column_name
