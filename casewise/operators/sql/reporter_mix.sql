-- Distinct suspect reports per slug and reporter qualification.
WITH pairs AS (
    SELECT DISTINCT c.slug, r.safety_report_id, r.reporter_qualification, r.serious
    FROM drug_catalog c
    JOIN case_drugs d ON d.drug_role = '1' AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
)
SELECT slug, reporter_qualification, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_reports
FROM pairs GROUP BY slug, reporter_qualification
