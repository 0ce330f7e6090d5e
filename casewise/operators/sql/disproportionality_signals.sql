-- Two-by-two report counts, PRR and ROR of every suspect name and reaction term in at least 3 reports.
WITH names AS (
    SELECT DISTINCT d.safety_report_id AS id, d.generic_name AS g
    FROM case_drugs d JOIN case_reports r ON r.safety_report_id = d.safety_report_id
    WHERE d.drug_role = '1' AND d.generic_name <> ''
),
terms AS (SELECT DISTINCT safety_report_id AS id, reaction_term AS t FROM case_reactions WHERE reaction_term IS NOT NULL),
universe AS (SELECT id FROM names INTERSECT SELECT id FROM terms),
by_name AS (SELECT g, count(*) AS n FROM names JOIN universe USING (id) GROUP BY g),
by_term AS (SELECT t, count(*) AS n FROM terms JOIN universe USING (id) GROUP BY t),
pairs AS (SELECT g, t, count(*) AS a FROM names JOIN terms USING (id) GROUP BY g, t HAVING count(*) >= 3),
tables AS (
    SELECT g, t, a, by_name.n - a AS b, by_term.n - a AS c,
           (SELECT count(*) FROM universe) - by_name.n - by_term.n + a AS d
    FROM pairs JOIN by_name USING (g) JOIN by_term USING (t)
)
SELECT g AS generic_name, t AS reaction_term, a, b, c, d,
       CASE WHEN c > 0 THEN (CAST(a AS DOUBLE) / (a + b)) / (CAST(c AS DOUBLE) / (c + d)) END AS prr,
       CASE WHEN b > 0 AND c > 0 THEN CAST(a AS DOUBLE) * d / (CAST(b AS DOUBLE) * c) END AS ror
FROM tables
