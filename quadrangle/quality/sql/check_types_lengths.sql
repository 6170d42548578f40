SELECT source, row_id, column_name, rule, cell
FROM extract_cells
WHERE rule IN ('type', 'length')
