-- uses: repair_verdicts, table_row_counts
SELECT table_name, count(*) FILTER (is_faulty) AS faulty_rows,
       count(*) FILTER (is_removed AND NOT is_faulty) AS dependent_rows,
       count(*) FILTER (NOT is_removed) AS kept_rows
FROM table_row_counts LEFT JOIN repair_verdicts USING (table_name)
GROUP BY table_name
