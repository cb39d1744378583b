"""Point-of-sale API records (one JSON payload per row) and their typed views.

Payloads are parsed once with ``from_json`` against narrow schemas whose leaves
are all strings, then cast, so JSON null and a missing key both give NULL and
numbers keep their text for grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsflow.functions.dates import parse_iso_timestamp

SALE_SCHEMA = (
    "idVenda string, idLavanderia string, lavanderia string, documentoEmpresa struct<identificador: string>, "
    "data string, status string, tipoPagamento string, codigoAutorizacaoEmissor string, codErro string, "
    "erro string, cupom string, voucher string, nomeCategoriaVoucher string, valor string, "
    "valorSemDesconto string, provedor string, adquirente string, bandeiraCartao string, tipoCartao string, "
    "requisicao string, cpfCliente string, nomeCliente string, telefoneCliente string, emailCliente string, "
    "pedido struct<itens: array<struct<maquina: string, tipoServico: string, servico: string>>>"
)
CUSTOMER_SCHEMA = (
    "id string, cpf string, nome string, email string, genero string, telefone string, dataCadastro string, "
    "primeiraCompra string, ultimaCompra string, dataNascimento string"
)
STORE_SCHEMA = (
    "id string, nome string, empresa string, documentoEmpresa struct<identificador: string>, "
    "endereco struct<logradouro: string, numero: string, complemento: string, nomeCidade: string, "
    "cidade: struct<uf: string>>"
)
MACHINE_SCHEMA = "id string, idLavanderia string, nome string, tipo string"

# Sales arrive in UTC; the business reports in local time, a fixed three hours behind.
LOCAL_OFFSET = "INTERVAL 3 HOURS"

SALE_COLUMNS = (
    "idlavanderia",
    "lavanderia",
    "documentoempresa",
    "idvenda",
    "data",
    "status",
    "tipopagamento",
    "codigoautorizacaoemissor",
    "coderro",
    "erro",
    "cupom",
    "voucher",
    "nomecategoriavoucher",
    "valor",
    "valorsemdesconto",
    "provedor",
    "adquirente",
    "bandeiracartao",
    "tipocartao",
    "requisicao",
    "cpfcliente",
    "nomecliente",
    "telefonecliente",
    "emailcliente",
)


def parse_sale(payload: Column | str) -> Column:
    return F.from_json(F.col(payload) if isinstance(payload, str) else payload, SALE_SCHEMA)


def sale_time_utc(s: Column) -> Column:
    return parse_iso_timestamp(s["data"])


def typed_sale_columns(s: Column) -> list[Column]:
    """The 24 typed sale columns from a parsed sale struct ``s``."""
    return [
        s["idLavanderia"].try_cast("int").alias("idlavanderia"),
        s["lavanderia"].alias("lavanderia"),
        s["documentoEmpresa"]["identificador"].alias("documentoempresa"),
        s["idVenda"].try_cast("bigint").alias("idvenda"),
        (sale_time_utc(s) - F.expr(LOCAL_OFFSET)).alias("data"),
        s["status"].alias("status"),
        s["tipoPagamento"].alias("tipopagamento"),
        s["codigoAutorizacaoEmissor"].alias("codigoautorizacaoemissor"),
        s["codErro"].alias("coderro"),
        s["erro"].alias("erro"),
        s["cupom"].alias("cupom"),
        s["voucher"].alias("voucher"),
        s["nomeCategoriaVoucher"].alias("nomecategoriavoucher"),
        s["valor"].try_cast("double").alias("valor"),
        s["valorSemDesconto"].try_cast("double").alias("valorsemdesconto"),
        s["provedor"].alias("provedor"),
        s["adquirente"].alias("adquirente"),
        s["bandeiraCartao"].alias("bandeiracartao"),
        s["tipoCartao"].alias("tipocartao"),
        s["requisicao"].alias("requisicao"),
        s["cpfCliente"].alias("cpfcliente"),
        s["nomeCliente"].alias("nomecliente"),
        s["telefoneCliente"].alias("telefonecliente"),
        s["emailCliente"].alias("emailcliente"),
    ]


def typed_sales(raw_sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sale rows from raw envelopes holding a ``payload`` column."""
    s = parse_sale("payload")
    return raw_sales.select(*keep, s.alias("_s")).select(*keep, *typed_sale_columns(F.col("_s")))


def settlement_key_from_request(requisicao: Column) -> Column:
    """Acquirer request id as the receivable key: trimmed, a trailing '.digits' removed."""
    return F.regexp_replace(F.trim(requisicao), r"\.\d+$", "")


def is_identified_customer(cpf: Column) -> Column:
    """A real customer tax id: not NULL, not '' and not the shared anonymous id."""
    return cpf.isNotNull() & (cpf != "") & (cpf != "00000000000")
