-- Distinct and serious reports per suspect generic name (NULL and '' are groups).
WITH pairs AS (
    SELECT DISTINCT d.safety_report_id, d.generic_name, r.serious
    FROM case_drugs d JOIN case_reports r USING (safety_report_id)
    WHERE d.drug_role = '1'
)
SELECT generic_name,
       CAST(count(*) AS BIGINT) AS report_count,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_count
FROM pairs
GROUP BY generic_name
