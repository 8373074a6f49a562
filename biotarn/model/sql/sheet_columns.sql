SELECT file_path, sheet, @clean(cell) AS column_name, min(place) AS place
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM sheet_rows WHERE row_no = 1)
WHERE column_name IS NOT NULL
GROUP BY ALL
