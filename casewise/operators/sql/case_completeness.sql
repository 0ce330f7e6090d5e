-- Stored reports missing child rows or key header values.
SELECT 'no_patient_row' AS "check", CAST(count(*) AS BIGINT) AS reports FROM case_reports r
 WHERE NOT EXISTS (SELECT 1 FROM case_patients p WHERE p.safety_report_id = r.safety_report_id)
UNION ALL SELECT 'no_drug_rows', count(*) FROM case_reports r
 WHERE NOT EXISTS (SELECT 1 FROM case_drugs d WHERE d.safety_report_id = r.safety_report_id)
UNION ALL SELECT 'no_suspect_drug', count(*) FROM case_reports r
 WHERE NOT EXISTS (SELECT 1 FROM case_drugs d WHERE d.safety_report_id = r.safety_report_id AND d.drug_role = '1')
UNION ALL SELECT 'no_reaction_rows', count(*) FROM case_reports r
 WHERE NOT EXISTS (SELECT 1 FROM case_reactions x WHERE x.safety_report_id = r.safety_report_id)
UNION ALL SELECT 'no_reaction_term', count(*) FROM case_reports r
 WHERE NOT EXISTS (SELECT 1 FROM case_reactions x WHERE x.safety_report_id = r.safety_report_id
                   AND x.reaction_term IS NOT NULL)
UNION ALL SELECT 'null_receipt_date', count(*) FROM case_reports WHERE receipt_date IS NULL
UNION ALL SELECT 'null_serious', count(*) FROM case_reports WHERE serious IS NULL
UNION ALL SELECT 'null_country', count(*) FROM case_reports WHERE reporter_country IS NULL
