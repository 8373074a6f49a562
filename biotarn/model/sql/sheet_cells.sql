-- Every data row with each named column of its sheet; once, without a name, if the sheet has none.
SELECT file_path, sheet, row_no, column_name, @clean(cells[place]) AS cell
FROM sheet_rows LEFT JOIN sheet_columns USING (file_path, sheet)
WHERE row_no <> 1
