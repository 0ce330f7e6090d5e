-- Top 15 reaction terms per slug by (reaction row, matching suspect row) pairs.
WITH pairs AS (
    SELECT c.slug, x.reaction_term
    FROM drug_catalog c
    JOIN case_drugs d
      ON d.drug_role = '1'
     AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
    JOIN case_reactions x ON x.safety_report_id = d.safety_report_id
    WHERE x.reaction_term IS NOT NULL
),
counted AS (
    SELECT slug, reaction_term, count(*) AS n FROM pairs GROUP BY slug, reaction_term
),
ranked AS (
    SELECT slug, CAST(row_number() OVER (PARTITION BY slug ORDER BY n DESC, reaction_term) AS INTEGER) AS rank,
           reaction_term, CAST(n AS BIGINT) AS n
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 15
