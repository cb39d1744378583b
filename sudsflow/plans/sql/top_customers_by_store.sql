-- uses: silver_sales_latest
WITH spend AS (
    SELECT idlavanderia, cpfcliente, sum(valor) AS spend, count(*) AS sales
    FROM silver_sales_latest
    WHERE status = 'SUCESSO' AND cpfcliente IS NOT NULL AND cpfcliente <> '' AND cpfcliente <> '00000000000'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY idlavanderia ORDER BY spend DESC NULLS LAST, cpfcliente) AS INTEGER) AS rank
    FROM spend
)
SELECT idlavanderia, rank, cpfcliente, spend, sales FROM ranked WHERE rank <= 10
