-- Matching suspect rows per slug and stored patient sex; NULL is its own group read as unknown.
SELECT c.slug, coalesce(p.sex, 'unknown') AS sex, CAST(count(*) AS BIGINT) AS n
FROM drug_catalog c
JOIN case_drugs d
  ON d.drug_role = '1'
 AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
JOIN case_reports r ON r.safety_report_id = d.safety_report_id
JOIN case_patients p ON p.safety_report_id = d.safety_report_id
GROUP BY c.slug, p.sex
