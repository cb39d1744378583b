-- One row per order item of the first stored version of each sale (load time left out).
WITH firsts AS (
    SELECT payload, extracted_at, fetch_id, page_no, item_no,
           row_number() OVER (PARTITION BY payload ORDER BY extracted_at, fetch_id, page_no, item_no) AS rn
    FROM pos_sales
), grouped AS (
    SELECT payload, row_number() OVER (
        PARTITION BY json_extract_string(payload, '$.idVenda'), json_extract_string(payload, '$.data'),
                     json_extract_string(payload, '$.requisicao'), json_extract_string(payload, '$.idLavanderia'),
                     json_extract_string(payload, '$.valor')
        ORDER BY extracted_at, fetch_id, page_no, item_no
    ) AS rn
    FROM firsts WHERE rn = 1
), items AS (
    SELECT payload,
           unnest(from_json(json_extract(payload, '$.pedido.itens'),
                            '[{"maquina": "VARCHAR", "tipoServico": "VARCHAR", "servico": "VARCHAR"}]')) AS item
    FROM grouped WHERE rn = 1
)
SELECT
    TRY_CAST(json_extract_string(payload, '$.idLavanderia') AS INTEGER) AS idlavanderia,
    json_extract_string(payload, '$.lavanderia') AS lavanderia,
    json_extract_string(payload, '$.documentoEmpresa.identificador') AS documentoempresa,
    TRY_CAST(json_extract_string(payload, '$.idVenda') AS BIGINT) AS idvenda,
    TRY_CAST(regexp_replace(json_extract_string(payload, '$.data'), 'Z$', '') AS TIMESTAMP) - INTERVAL 3 HOUR AS data,
    json_extract_string(payload, '$.status') AS status,
    json_extract_string(payload, '$.tipoPagamento') AS tipopagamento,
    json_extract_string(payload, '$.bandeiraCartao') AS bandeiracartao,
    json_extract_string(payload, '$.tipoCartao') AS tipocartao,
    json_extract_string(payload, '$.codigoAutorizacaoEmissor') AS codigoautorizacaoemissor,
    json_extract_string(payload, '$.codErro') AS coderro,
    json_extract_string(payload, '$.erro') AS erro,
    TRY_CAST(json_extract_string(payload, '$.valor') AS DOUBLE) AS valor,
    TRY_CAST(json_extract_string(payload, '$.valorSemDesconto') AS DOUBLE) AS valorsemdesconto,
    item.maquina AS maquina,
    item.tipoServico AS tiposervico,
    item.servico AS servico,
    json_extract_string(payload, '$.cpfCliente') AS cpfcliente,
    json_extract_string(payload, '$.nomeCliente') AS nomecliente,
    json_extract_string(payload, '$.telefoneCliente') AS telefonecliente,
    json_extract_string(payload, '$.emailCliente') AS emailcliente
FROM items
