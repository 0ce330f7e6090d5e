-- Top 12 concomitant generic names per slug by distinct co-reporting reports.
WITH suspect_reports AS (
    SELECT DISTINCT c.slug, d.safety_report_id
    FROM drug_catalog c
    JOIN case_drugs d
      ON d.drug_role = '1'
     AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
),
counted AS (
    SELECT s.slug, o.generic_name AS co_drug, count(DISTINCT s.safety_report_id) AS n
    FROM suspect_reports s
    JOIN case_drugs o ON o.safety_report_id = s.safety_report_id
    WHERE o.drug_role = '2' AND o.generic_name IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT slug, CAST(row_number() OVER (PARTITION BY slug ORDER BY n DESC, co_drug) AS INTEGER) AS rank,
           co_drug, CAST(n AS BIGINT) AS co_occurrences
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 12
