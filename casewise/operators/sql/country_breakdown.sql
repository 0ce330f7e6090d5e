-- Distinct suspect reports, serious and deaths per slug and reporting country.
WITH pairs AS (
    SELECT DISTINCT c.slug, r.safety_report_id, r.reporter_country, r.serious, r.serious_death
    FROM drug_catalog c
    JOIN case_drugs d ON d.drug_role = '1' AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
)
SELECT slug, reporter_country, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_reports,
       CAST(count(*) FILTER (WHERE serious_death) AS BIGINT) AS death_reports
FROM pairs GROUP BY slug, reporter_country
