-- Reports listing a generic name more than once, with the extra rows.
WITH per AS (
    SELECT safety_report_id, generic_name, count(*) AS c, count(*) FILTER (WHERE drug_role = '1') AS s
    FROM case_drugs WHERE generic_name IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT generic_name, CAST(count(*) AS BIGINT) AS reports, CAST(sum(c - 1) AS BIGINT) AS extra_rows,
       CAST(sum(greatest(s - 1, 0)) AS BIGINT) AS suspect_extra_rows
FROM per GROUP BY generic_name
