-- uses: silver_sales_latest
WITH mix AS (
    SELECT idlavanderia, CAST(date_trunc('month', data) AS DATE) AS month,
           coalesce(upper(trim(tipopagamento)), 'UNKNOWN') AS payment,
           nullif(upper(trim(bandeiracartao)), '') AS brand,
           count(*) AS sales, sum(valor) AS gross
    FROM silver_sales_latest WHERE status = 'SUCESSO'
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN sum(gross) OVER (PARTITION BY idlavanderia, month) <> 0
               THEN gross / sum(gross) OVER (PARTITION BY idlavanderia, month) END AS share
FROM mix
