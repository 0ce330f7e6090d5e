-- Share of serious reports per receipt quarter.
SELECT CAST(date_trunc('quarter', receipt_date) AS DATE) AS quarter, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE serious) AS BIGINT) AS serious_reports,
       CAST(count(*) FILTER (WHERE serious IS NULL) AS BIGINT) AS unknown_serious,
       CAST(round(100.0 * count(*) FILTER (WHERE serious) / count(*), 1) AS DOUBLE) AS pct_serious
FROM case_reports WHERE receipt_date IS NOT NULL
GROUP BY 1
