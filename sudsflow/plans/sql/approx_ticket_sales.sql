-- uses: silver_sales_latest
-- Exact sale counts per store behind the approximate quantiles.
SELECT idlavanderia, count(*) AS sales FROM silver_sales_latest WHERE status = 'SUCESSO' AND valor IS NOT NULL GROUP BY 1
