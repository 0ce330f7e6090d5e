-- Recorded counters of each run against the rows stored under its id.
WITH s AS (
    SELECT l.etl_run_id, l.status, l.rows_loaded,
           (SELECT count(*) FROM case_reports x WHERE x.etl_run_id = l.etl_run_id) AS reports_stored,
           (SELECT count(*) FROM case_patients x WHERE x.etl_run_id = l.etl_run_id) AS patients_stored,
           (SELECT count(*) FROM case_drugs x WHERE x.etl_run_id = l.etl_run_id) AS drugs_stored,
           (SELECT count(*) FROM case_reactions x WHERE x.etl_run_id = l.etl_run_id) AS reactions_stored
    FROM load_runs l
)
SELECT etl_run_id, status, rows_loaded, CAST(reports_stored AS BIGINT) AS reports_stored,
       CAST(patients_stored AS BIGINT) AS patients_stored, CAST(drugs_stored AS BIGINT) AS drugs_stored,
       CAST(reactions_stored AS BIGINT) AS reactions_stored,
       reports_stored = rows_loaded AND patients_stored = reports_stored AS consistent
FROM s
