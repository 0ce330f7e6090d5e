-- Report KPIs per slug and overall, counting suspect drug rows only.
WITH matched AS (
    SELECT DISTINCT c.slug, d.safety_report_id
    FROM drug_catalog c
    JOIN case_drugs d ON d.drug_role = '1' AND (contains(lower(d.generic_name), c.slug) OR contains(lower(d.medicinal_product), c.slug))
),
per_slug AS (
    SELECT m.slug, count(*) AS t, count(*) FILTER (WHERE r.serious) AS s, count(*) FILTER (WHERE r.serious_death) AS d
    FROM matched m JOIN case_reports r USING (safety_report_id)
    GROUP BY m.slug
),
slugs AS (
    SELECT c.slug, coalesce(p.t, 0) AS t, coalesce(p.s, 0) AS s, coalesce(p.d, 0) AS d
    FROM drug_catalog c LEFT JOIN per_slug p USING (slug)
    UNION ALL
    SELECT NULL, count(*), count(*) FILTER (WHERE r.serious), count(*) FILTER (WHERE r.serious_death)
    FROM case_reports r
    WHERE r.safety_report_id IN (SELECT safety_report_id FROM case_drugs WHERE drug_role = '1')
)
SELECT slug, CAST(t AS BIGINT) AS total_reports, CAST(s AS BIGINT) AS serious_reports, CAST(d AS BIGINT) AS death_reports,
       CAST(CASE WHEN t = 0 THEN NULL ELSE round(100.0 * s / t, 1) END AS DOUBLE) AS pct_serious
FROM slugs
