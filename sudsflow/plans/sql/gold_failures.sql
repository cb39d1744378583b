-- uses: silver_sales
WITH m AS (
    SELECT DISTINCT TRY_CAST(coderro AS INTEGER) AS cd_erroapi, erro AS ds_erro
    FROM silver_sales WHERE status = 'FALHA' AND coderro IS NOT NULL AND coderro <> ''
)
SELECT CAST(row_number() OVER (ORDER BY cd_erroapi NULLS LAST, ds_erro NULLS LAST) AS INTEGER) AS cd_erro, cd_erroapi, ds_erro
FROM m
