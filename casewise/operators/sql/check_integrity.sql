-- Key and reference violations of the four case tables.
WITH runs AS (SELECT DISTINCT etl_run_id FROM load_runs),
ids AS (SELECT DISTINCT safety_report_id FROM case_reports WHERE safety_report_id IS NOT NULL)
SELECT 'case_reports' AS table_name, 'null_key' AS "check", CAST(count(*) FILTER (WHERE safety_report_id IS NULL) AS BIGINT) AS violations FROM case_reports
UNION ALL SELECT 'case_reports', 'duplicate_key', (SELECT count(*) FROM (SELECT safety_report_id FROM case_reports GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'case_reports', 'orphan', 0
UNION ALL SELECT 'case_reports', 'unknown_run', count(*) FROM case_reports WHERE etl_run_id IS NOT NULL AND etl_run_id NOT IN (SELECT etl_run_id FROM runs)
UNION ALL SELECT 'case_patients', 'null_key', count(*) FILTER (WHERE safety_report_id IS NULL) FROM case_patients
UNION ALL SELECT 'case_patients', 'duplicate_key', (SELECT count(*) FROM (SELECT safety_report_id FROM case_patients GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'case_patients', 'orphan', count(*) FROM case_patients WHERE safety_report_id NOT IN (SELECT safety_report_id FROM ids) OR safety_report_id IS NULL
UNION ALL SELECT 'case_patients', 'unknown_run', count(*) FROM case_patients WHERE etl_run_id IS NOT NULL AND etl_run_id NOT IN (SELECT etl_run_id FROM runs)
UNION ALL SELECT 'case_drugs', 'null_key', count(*) FILTER (WHERE safety_report_id IS NULL) FROM case_drugs
UNION ALL SELECT 'case_drugs', 'duplicate_key', (SELECT count(*) FROM (SELECT safety_report_id, drug_seq FROM case_drugs GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'case_drugs', 'orphan', count(*) FROM case_drugs WHERE safety_report_id NOT IN (SELECT safety_report_id FROM ids) OR safety_report_id IS NULL
UNION ALL SELECT 'case_drugs', 'unknown_run', count(*) FROM case_drugs WHERE etl_run_id IS NOT NULL AND etl_run_id NOT IN (SELECT etl_run_id FROM runs)
UNION ALL SELECT 'case_reactions', 'null_key', count(*) FILTER (WHERE safety_report_id IS NULL) FROM case_reactions
UNION ALL SELECT 'case_reactions', 'duplicate_key', (SELECT count(*) FROM (SELECT safety_report_id, reaction_seq FROM case_reactions GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'case_reactions', 'orphan', count(*) FROM case_reactions WHERE safety_report_id NOT IN (SELECT safety_report_id FROM ids) OR safety_report_id IS NULL
UNION ALL SELECT 'case_reactions', 'unknown_run', count(*) FROM case_reactions WHERE etl_run_id IS NOT NULL AND etl_run_id NOT IN (SELECT etl_run_id FROM runs)
