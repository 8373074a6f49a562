SELECT file_path, sheet, row_no, map_from_entries(list((column_name, cell)) FILTER (column_name IS NOT NULL)) AS cell
FROM sheet_cells
GROUP BY file_path, sheet, row_no
