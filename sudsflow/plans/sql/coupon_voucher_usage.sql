-- uses: silver_sales_latest
WITH codes AS (
    SELECT 'cupom' AS kind, upper(trim(cupom)) AS code, cpfcliente, valor, valorsemdesconto FROM silver_sales_latest WHERE status = 'SUCESSO'
    UNION ALL
    SELECT 'voucher', upper(trim(voucher)), cpfcliente, valor, valorsemdesconto FROM silver_sales_latest WHERE status = 'SUCESSO'
)
SELECT kind, code, count(*) AS uses,
       count(DISTINCT CASE WHEN cpfcliente IS NOT NULL AND cpfcliente <> '00000000000' THEN cpfcliente END) AS customers,
       sum(valorsemdesconto - valor) AS discount
FROM codes WHERE code IS NOT NULL AND code <> ''
GROUP BY 1, 2
