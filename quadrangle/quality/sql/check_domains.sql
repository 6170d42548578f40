SELECT source, row_id, column_name, rule, cell
FROM extract_cells
WHERE rule = 'domain' OR (rule = 'required' AND column_name = 'instnm')
