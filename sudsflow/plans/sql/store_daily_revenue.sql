-- uses: silver_sales_latest
SELECT idlavanderia, CAST(data AS DATE) AS sale_date, count(*) AS sales, sum(valor) AS gross,
       sum(valorsemdesconto) AS list_gross, sum(valorsemdesconto) - sum(valor) AS discount
FROM silver_sales_latest WHERE status = 'SUCESSO'
GROUP BY 1, 2
