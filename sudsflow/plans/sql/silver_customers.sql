-- One row per customer id: the snapshot with the latest last purchase (NULL first) wins (load time left out).
WITH typed AS (
    SELECT
        TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id,
        TRY_CAST(json_extract_string(payload, '$.cpf') AS BIGINT) AS cpf,
        json_extract_string(payload, '$.nome') AS nome,
        json_extract_string(payload, '$.email') AS email,
        json_extract_string(payload, '$.genero') AS genero,
        json_extract_string(payload, '$.telefone') AS telefone,
        TRY_CAST(regexp_replace(json_extract_string(payload, '$.dataCadastro'), 'Z$', '') AS TIMESTAMP) AS datacadastro,
        TRY_CAST(regexp_replace(json_extract_string(payload, '$.primeiraCompra'), 'Z$', '') AS TIMESTAMP) AS primeiracompra,
        TRY_CAST(regexp_replace(json_extract_string(payload, '$.ultimaCompra'), 'Z$', '') AS TIMESTAMP) AS ultimacompra,
        TRY_CAST(regexp_replace(json_extract_string(payload, '$.dataNascimento'), 'Z$', '') AS TIMESTAMP) AS datanascimento,
        extracted_at, fetch_id
    FROM pos_customers
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY ultimacompra DESC NULLS FIRST, extracted_at DESC, fetch_id DESC
    ) AS rn
    FROM typed
)
SELECT id, cpf, nome, email, genero, telefone, datacadastro, primeiracompra, ultimacompra, datanascimento
FROM ranked WHERE rn = 1
