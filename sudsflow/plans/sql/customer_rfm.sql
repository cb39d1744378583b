-- uses: silver_sales_latest
SELECT cpfcliente, max(CAST(data AS DATE)) AS last_sale,
       CAST(DATE '2026-01-01' - max(CAST(data AS DATE)) AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(valor) AS monetary, count(DISTINCT idlavanderia) AS stores
FROM silver_sales_latest
WHERE status = 'SUCESSO' AND cpfcliente IS NOT NULL AND cpfcliente <> '' AND cpfcliente <> '00000000000'
GROUP BY 1
