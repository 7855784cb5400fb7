-- uses: daily_advisory_build, quality_report
WITH sizes AS (
    SELECT layer, count(*) AS tables_built, sum(row_count)::BIGINT AS rows_built
    FROM daily_advisory_build
    GROUP BY layer
),
results AS (
    SELECT layer, list_position(['bronze', 'silver', 'gold'], layer) AS step, count(*) AS ran,
           count(*) FILTER (NOT passed) AS failed, sum(failures)::BIGINT AS violations
    FROM quality_report
    GROUP BY layer
),
gated AS (
    SELECT *, NOT EXISTS (FROM results e WHERE e.step < r.step AND e.failed > 0) AS is_built
    FROM results r JOIN sizes USING (layer)
)
SELECT layer,
       CASE WHEN NOT is_built THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END
           AS status,
       if(is_built, tables_built, 0) AS relations, if(is_built, rows_built, 0) AS row_count,
       if(is_built, ran, 0) AS checks_run, if(is_built, failed, 0) AS checks_failed,
       if(is_built, violations, 0) AS failures
FROM gated
