-- uses: silver_cycles
SELECT idlavanderia, upper(trim(maquina)) AS machine, upper(trim(tiposervico)) AS service,
       CAST(data AS DATE) AS cycle_date, count(*) AS cycles
FROM silver_cycles WHERE status = 'SUCESSO' GROUP BY 1, 2, 3, 4
