-- Stored reports by number of drug rows, with serious and death counts.
WITH n AS (
    SELECT r.safety_report_id, r.serious, r.serious_death,
           (SELECT count(*) FROM case_drugs d WHERE d.safety_report_id = r.safety_report_id) AS n_drugs
    FROM case_reports r
)
SELECT CAST(n_drugs AS INTEGER) AS n_drugs, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_reports,
       CAST(count(*) FILTER (WHERE serious_death) AS BIGINT) AS death_reports
FROM n GROUP BY n_drugs
