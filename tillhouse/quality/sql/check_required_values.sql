-- uses: checked_cells, required_columns
SELECT table_name, column_name, record_id
FROM checked_cells JOIN required_columns USING (table_name, column_name)
WHERE cell IS NULL
