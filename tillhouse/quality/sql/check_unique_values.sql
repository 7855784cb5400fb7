-- uses: checked_cells, unique_columns
SELECT table_name, column_name, cell AS repeated_value, count(*) AS occurrences
FROM checked_cells JOIN unique_columns USING (table_name, column_name)
GROUP BY ALL
HAVING count(cell) > 1
