-- uses: silver_sales_latest
WITH active AS (
    SELECT DISTINCT cpfcliente, CAST(date_trunc('month', data) AS DATE) AS activity_month
    FROM silver_sales_latest
    WHERE status = 'SUCESSO' AND cpfcliente IS NOT NULL AND cpfcliente <> '' AND cpfcliente <> '00000000000'
),
cohort AS (SELECT cpfcliente, min(activity_month) AS cohort_month FROM active GROUP BY 1),
counts AS (
    SELECT c.cohort_month, a.activity_month, count(*) AS customers
    FROM active a JOIN cohort c USING (cpfcliente) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, activity_month, CAST(datediff('month', cohort_month, activity_month) AS INTEGER) AS months_since,
       customers, cohort_size, customers / cohort_size AS retention
FROM counts JOIN sizes USING (cohort_month)
