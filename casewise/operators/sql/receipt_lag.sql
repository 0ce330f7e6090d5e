-- Receipt minus receive date in days, per receipt year.
SELECT CAST(year(receipt_date) AS INTEGER) AS receipt_year, CAST(count(*) AS BIGINT) AS reports,
       CAST(avg(receipt_date - receive_date) AS DOUBLE) AS mean_lag_days,
       CAST(max(receipt_date - receive_date) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE receipt_date - receive_date < 0) AS BIGINT) AS negative_lags
FROM case_reports
WHERE receipt_date IS NOT NULL AND receive_date IS NOT NULL
GROUP BY 1
