-- uses: silver_sales_latest
WITH counts AS (
    SELECT idlavanderia, CAST(isodow(data) AS INTEGER) AS weekday, CAST(hour(data) AS INTEGER) AS hour, count(*) AS sales
    FROM silver_sales_latest WHERE status = 'SUCESSO' GROUP BY 1, 2, 3
),
days AS (
    SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n
    FROM range(DATE '2024-04-01', DATE '2026-01-01', INTERVAL 1 DAY) AS t(d) GROUP BY 1
)
SELECT idlavanderia, weekday, hour, sales, sales / n AS avg_sales FROM counts JOIN days USING (weekday)
