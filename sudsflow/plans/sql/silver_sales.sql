-- Typed sales, one row per distinct stored payload; time shifted three hours back (load time left out).
WITH v AS (SELECT DISTINCT payload FROM pos_sales)
SELECT
    TRY_CAST(json_extract_string(payload, '$.idLavanderia') AS INTEGER) AS idlavanderia,
    json_extract_string(payload, '$.lavanderia') AS lavanderia,
    json_extract_string(payload, '$.documentoEmpresa.identificador') AS documentoempresa,
    TRY_CAST(json_extract_string(payload, '$.idVenda') AS BIGINT) AS idvenda,
    TRY_CAST(regexp_replace(json_extract_string(payload, '$.data'), 'Z$', '') AS TIMESTAMP) - INTERVAL 3 HOUR AS data,
    json_extract_string(payload, '$.status') AS status,
    json_extract_string(payload, '$.tipoPagamento') AS tipopagamento,
    json_extract_string(payload, '$.codigoAutorizacaoEmissor') AS codigoautorizacaoemissor,
    json_extract_string(payload, '$.codErro') AS coderro,
    json_extract_string(payload, '$.erro') AS erro,
    json_extract_string(payload, '$.cupom') AS cupom,
    json_extract_string(payload, '$.voucher') AS voucher,
    json_extract_string(payload, '$.nomeCategoriaVoucher') AS nomecategoriavoucher,
    TRY_CAST(json_extract_string(payload, '$.valor') AS DOUBLE) AS valor,
    TRY_CAST(json_extract_string(payload, '$.valorSemDesconto') AS DOUBLE) AS valorsemdesconto,
    json_extract_string(payload, '$.provedor') AS provedor,
    json_extract_string(payload, '$.adquirente') AS adquirente,
    json_extract_string(payload, '$.bandeiraCartao') AS bandeiracartao,
    json_extract_string(payload, '$.tipoCartao') AS tipocartao,
    json_extract_string(payload, '$.requisicao') AS requisicao,
    json_extract_string(payload, '$.cpfCliente') AS cpfcliente,
    json_extract_string(payload, '$.nomeCliente') AS nomecliente,
    json_extract_string(payload, '$.telefoneCliente') AS telefonecliente,
    json_extract_string(payload, '$.emailCliente') AS emailcliente
FROM v
