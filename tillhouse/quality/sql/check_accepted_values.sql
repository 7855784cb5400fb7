-- uses: checked_cells, value_lists
SELECT table_name, column_name, cell AS rejected_value, count(*) AS occurrences
FROM checked_cells JOIN value_lists USING (table_name, column_name)
WHERE NOT list_contains(accepted, cell)
GROUP BY ALL
