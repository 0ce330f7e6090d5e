-- The first quarter in which each pair met the criteria of a signal, counted anew for every quarter.
WITH dated AS (
    SELECT safety_report_id AS id, CAST(date_trunc('quarter', receipt_date) AS DATE) AS q
    FROM case_reports WHERE receipt_date IS NOT NULL
),
names AS (
    SELECT DISTINCT d.safety_report_id AS id, d.generic_name AS g
    FROM case_drugs d WHERE d.drug_role = '1' AND d.generic_name <> ''
),
terms AS (SELECT DISTINCT safety_report_id AS id, reaction_term AS t FROM case_reactions WHERE reaction_term IS NOT NULL),
universe AS (SELECT * FROM dated WHERE id IN (SELECT id FROM names) AND id IN (SELECT id FROM terms)),
quarters AS (SELECT u.q, (SELECT count(*) FROM universe e WHERE e.q <= u.q) AS n FROM (SELECT DISTINCT q FROM universe) u),
by_name AS (
    SELECT quarters.q, g, count(*) AS n FROM quarters JOIN universe ON universe.q <= quarters.q JOIN names USING (id)
    GROUP BY quarters.q, g
),
by_term AS (
    SELECT quarters.q, t, count(*) AS n FROM quarters JOIN universe ON universe.q <= quarters.q JOIN terms USING (id)
    GROUP BY quarters.q, t
),
pairs AS (
    SELECT quarters.q, g, t, count(*) AS a
    FROM quarters JOIN universe ON universe.q <= quarters.q JOIN names USING (id) JOIN terms USING (id)
    GROUP BY quarters.q, g, t HAVING count(*) >= 3
),
tables AS (
    SELECT q, g, t, CAST(a AS DOUBLE) AS a, CAST(by_name.n - a AS DOUBLE) AS b, CAST(by_term.n - a AS DOUBLE) AS c,
           CAST(quarters.n - by_name.n - by_term.n + a AS DOUBLE) AS d, CAST(quarters.n AS DOUBLE) AS n
    FROM pairs JOIN by_name USING (q, g) JOIN by_term USING (q, t) JOIN quarters USING (q)
),
figures AS (
    SELECT *, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
           CASE WHEN c + d > 0 AND b + d > 0 THEN n * greatest(0, abs(a * d - b * c) - n / 2) * greatest(0, abs(a * d - b * c) - n / 2)
               / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi2
    FROM tables
),
signals AS (SELECT * FROM figures WHERE (prr >= 2 OR prr IS NULL) AND chi2 >= 4)
SELECT g AS generic_name, t AS reaction_term, min(q) AS first_quarter, CAST(arg_min(a, q) AS BIGINT) AS a,
       arg_min(struct_pack(x := prr), q).x AS prr, arg_min(chi2, q) AS chi2,
       max(q) = (SELECT max(q) FROM quarters) AS active
FROM signals GROUP BY g, t
