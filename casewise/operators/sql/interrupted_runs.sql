-- Runs left started, with the reports stored under them.
SELECT l.etl_run_id, l.drug_name, l.started_at, l.rows_extracted,
       CAST((SELECT count(*) FROM case_reports r WHERE r.etl_run_id = l.etl_run_id) AS BIGINT) AS reports_stored
FROM load_runs l WHERE l.status = 'started'
