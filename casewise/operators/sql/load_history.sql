-- Load audit per search brand.
SELECT l.drug_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'complete') AS BIGINT) AS complete_runs,
       CAST(count(*) FILTER (WHERE status = 'started') AS BIGINT) AS started_runs,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_runs,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded, CAST(sum(rows_skipped) AS BIGINT) AS rows_skipped,
       CAST(sum((SELECT count(*) FROM case_reports r WHERE r.etl_run_id = l.etl_run_id)) AS BIGINT) AS reports_stored,
       max(completed_at) AS last_completed_at
FROM load_runs l GROUP BY l.drug_name
