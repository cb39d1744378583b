-- Every distinct machine version (load time left out).
SELECT DISTINCT
    TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(payload, '$.idLavanderia') AS BIGINT) AS idlavanderia,
    json_extract_string(payload, '$.nome') AS nome,
    json_extract_string(payload, '$.tipo') AS tipo
FROM pos_catalog WHERE entity = 'maquinas'
