-- Distinct suspect reports per slug meeting each seriousness criterion.
WITH pairs AS (
    SELECT DISTINCT c.slug, r.*
    FROM drug_catalog c
    JOIN case_drugs d ON d.drug_role = '1' AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
),
counted AS (
    SELECT slug, count(*) AS reports,
           count(*) FILTER (WHERE serious) AS serious, count(*) FILTER (WHERE serious_death) AS death,
           count(*) FILTER (WHERE serious_hospitalization) AS hospitalization,
           count(*) FILTER (WHERE serious_lifethreat) AS lifethreat,
           count(*) FILTER (WHERE serious_disability) AS disability,
           count(*) FILTER (WHERE serious_congenital) AS congenital,
           count(*) FILTER (WHERE serious_other) AS other
    FROM pairs GROUP BY slug
)
SELECT c.slug,
       CAST(coalesce(reports, 0) AS BIGINT) AS reports, CAST(coalesce(serious, 0) AS BIGINT) AS serious,
       CAST(coalesce(death, 0) AS BIGINT) AS death, CAST(coalesce(hospitalization, 0) AS BIGINT) AS hospitalization,
       CAST(coalesce(lifethreat, 0) AS BIGINT) AS lifethreat, CAST(coalesce(disability, 0) AS BIGINT) AS disability,
       CAST(coalesce(congenital, 0) AS BIGINT) AS congenital, CAST(coalesce(other, 0) AS BIGINT) AS other
FROM drug_catalog c LEFT JOIN counted k ON k.slug = c.slug
