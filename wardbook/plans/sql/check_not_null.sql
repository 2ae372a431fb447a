-- uses: table_cells
SELECT table_name, column_name, row_key
FROM table_cells
WHERE value IS NULL
