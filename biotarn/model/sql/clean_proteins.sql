SELECT file_path, row_no, list_extract(list_filter([trim(COLUMNS(* EXCLUDE (file_path, row_no)), ' ')],
                                                   lambda cell: cell NOT IN ('', 'NA')), 1)
FROM protein_rows
