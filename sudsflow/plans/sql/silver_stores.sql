-- Flattened stores, the latest snapshot per id (load time left out).
WITH ranked AS (
    SELECT payload, row_number() OVER (
        PARTITION BY json_extract_string(payload, '$.id') ORDER BY extracted_at DESC, fetch_id DESC
    ) AS rn
    FROM pos_catalog WHERE entity = 'lavanderias'
)
SELECT
    TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id,
    json_extract_string(payload, '$.nome') AS nome,
    json_extract_string(payload, '$.empresa') AS empresa,
    json_extract_string(payload, '$.documentoEmpresa.identificador') AS cnpj,
    concat_ws(' ', json_extract_string(payload, '$.endereco.logradouro'), json_extract_string(payload, '$.endereco.numero'),
              json_extract_string(payload, '$.endereco.complemento')) AS endereco,
    json_extract_string(payload, '$.endereco.nomeCidade') AS cidade,
    json_extract_string(payload, '$.endereco.cidade.uf') AS uf
FROM ranked WHERE rn = 1
