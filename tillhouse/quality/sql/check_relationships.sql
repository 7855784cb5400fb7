-- uses: checked_cells, foreign_keys
SELECT table_name, column_name, record_id, cell::BIGINT AS missing_key
FROM checked_cells c JOIN foreign_keys k USING (table_name, column_name)
WHERE cell IS NOT NULL AND NOT EXISTS (
    FROM checked_cells p
    WHERE p.table_name = k.parent AND p.column_name = k.parent_key AND p.cell = c.cell
)
