-- Distinct reports, serious reports and generic names per suspect-row manufacturer.
SELECT d.manufacturer_name,
       CAST(count(DISTINCT d.safety_report_id) AS BIGINT) AS reports,
       CAST(count(DISTINCT CASE WHEN r.serious THEN d.safety_report_id END) AS BIGINT) AS serious_reports,
       CAST(count(DISTINCT d.generic_name) AS BIGINT) AS products
FROM case_drugs d JOIN case_reports r USING (safety_report_id)
WHERE d.drug_role = '1' AND d.manufacturer_name IS NOT NULL
GROUP BY d.manufacturer_name
