-- Suspect generic name by reaction term pair counts for the ten commonest terms.
WITH common AS (
    SELECT reaction_term FROM case_reactions
    WHERE reaction_term IS NOT NULL
    GROUP BY reaction_term
    ORDER BY count(*) DESC, reaction_term
    LIMIT 10
)
SELECT d.generic_name, x.reaction_term, CAST(count(*) AS BIGINT) AS n
FROM case_drugs d
JOIN case_reports r ON r.safety_report_id = d.safety_report_id
JOIN case_reactions x ON x.safety_report_id = d.safety_report_id
WHERE d.drug_role = '1' AND x.reaction_term IN (SELECT reaction_term FROM common)
GROUP BY d.generic_name, x.reaction_term
