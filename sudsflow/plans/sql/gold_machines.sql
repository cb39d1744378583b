-- uses: silver_machines
SELECT id AS cd_maquina, idlavanderia AS cd_lavanderia, nome AS ds_maquina, tipo AS ds_servico FROM silver_machines
