-- uses: silver_sales
WITH m AS (SELECT DISTINCT cupom AS ds_cupom FROM silver_sales WHERE cupom IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ds_cupom) AS INTEGER) AS cd_cupom, ds_cupom FROM m
