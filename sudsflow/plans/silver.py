"""Silver layer: typed, deduplicated tables rebuilt from the raw tables.

Each job takes raw records (or envelopes) and an optional load time; the load
time becomes ``datepartition`` and is one value per run.  Strict casts never
abort a load: a row whose non-empty value fails its cast goes to quarantine
(:func:`bank1_quarantine`, :func:`receivable_quarantine`) and out of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.dates import parse_dmy_date, parse_dmy_timestamp, parse_iso_timestamp, strict_dmy_date
from sudsflow.functions.numbers import comma_decimal, comma_decimal_rejected, grouped_money
from sudsflow.operators.versions import earliest_per_key, latest_per_key, nulls_greatest
from sudsflow.plans import raw as rawjobs
from sudsflow.sources.pos import (
    CUSTOMER_SCHEMA,
    MACHINE_SCHEMA,
    SALE_COLUMNS,
    STORE_SCHEMA,
    parse_sale,
    typed_sale_columns,
)
from sudsflow.sources.tables import (
    ACCOUNT_SHEETS,
    CARD_PAGES,
    LANDING_LINES,
    POS_CATALOG,
    POS_CUSTOMERS,
    POS_SALES,
    read_table,
)

POS_ORDER = list(rawjobs.POS_ORDER)


def _load_time(load_time: Column | None) -> Column:
    return (load_time if load_time is not None else F.localtimestamp()).alias("datepartition")


# ------------------------------------------------------------------ bank 1

BANK1_MONEY = ("debito", "credito", "saldo")


def _bank1_rejected(records: DataFrame) -> Column:
    bad = F.lit(False)
    for c in BANK1_MONEY:
        bad = bad | comma_decimal_rejected(c)
    return bad


def bank1(records: DataFrame, load_time: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bank 1 statement rows: day-first date, trimmed text, decimal-comma amounts.

    Rows are distinct within the columns to ``keep``, such as their file.
    """
    ok = records.where(~_bank1_rejected(records))
    typed = ok.select(
        *keep,
        F.lit("bank1").alias("ds_banco"),
        parse_dmy_date("data").alias("datatransacao"),
        F.trim("documento").alias("documento"),
        F.trim("historico").alias("historico"),
        comma_decimal("debito").alias("debito"),
        comma_decimal("credito").alias("credito"),
        comma_decimal("saldo").alias("saldo"),
        F.trim("descricao").alias("descricao"),
    )
    kept = typed.where(
        F.col("datatransacao").isNotNull() & (F.col("debito").isNotNull() | F.col("credito").isNotNull())
    ).distinct()
    return kept.select("*", _load_time(load_time))


def _quarantine(records: DataFrame, source: str, checks: dict[str, Column]) -> DataFrame:
    """``(source, column_name, bad_value, occurrences)`` for values failing their cast."""
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value"), bad.alias("bad"))
            for name, bad in checks.items()
        ]
    )
    return (
        records.select(F.explode(entries).alias("e"))
        .where(F.col("e.bad"))
        .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.bad_value").alias("bad_value"))
        .agg(F.count("*").alias("occurrences"))
        .select(F.lit(source).alias("source"), "column_name", "bad_value", "occurrences")
    )


def bank1_quarantine(records: DataFrame) -> DataFrame:
    return _quarantine(records, "bank1", {c: comma_decimal_rejected(c) for c in BANK1_MONEY})


# ------------------------------------------------------------------ bank 3


def bank3(entries: DataFrame, load_time: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bank 3 entries, one row per distinct entry within the columns to ``keep``."""
    typed = entries.select(
        *keep,
        F.lit("bank3").alias("ds_banco"),
        F.col("data_lancamento").alias("datatransacao"),
        F.col("data_contabil").alias("datacontabil"),
        F.trim("titulo").alias("titulo"),
        F.trim("descricao").alias("descricao"),
        "entrada",
        "saida",
        "saldo_do_dia",
    )
    kept = typed.where(
        F.col("datatransacao").isNotNull() & (F.col("entrada").isNotNull() | F.col("saida").isNotNull())
    ).distinct()
    return kept.select("*", _load_time(load_time))


# ------------------------------------------------------------------ card lines


def card_lines(records: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Typed card statement records; the first extracted amount as decimal(12,2)."""
    return records.select(
        F.lit("bank1").alias("ds_banco"),
        strict_dmy_date("data_transacao").alias("data_transacao"),
        strict_dmy_date("dt_vencimento_fatura").alias("dt_vencimento_fatura"),
        "portador",
        "cartao",
        "descricao",
        grouped_money(F.get(F.col("valores_extraidos"), 0)).alias("valores_extraidos"),
        _load_time(load_time),
    )


# ------------------------------------------------------------------ receivables

RECEIVABLE_MONEY = ("valor_bruto", "valor_liquido", "desconto_de_mdr", "desconto_de_antecipacao", "desconto_unificado")


def _receivable_casts() -> dict[str, Column]:
    whole = r"^\s*[+-]?\d+\s*$"
    casts = {
        "stonecode": F.when(F.col("stonecode").rlike(whole), F.trim("stonecode").try_cast("bigint")),
        "stone_id": F.when(F.col("stone_id").rlike(whole), F.trim("stone_id").try_cast("decimal(38,0)")),
        "qtd_de_parcelas": F.when(F.col("qtd_de_parcelas").rlike(whole), F.trim("qtd_de_parcelas").try_cast("int")),
        "no_da_parcela": F.when(F.col("no_da_parcela").rlike(whole), F.trim("no_da_parcela").try_cast("int")),
        "data_da_venda": parse_dmy_timestamp("data_da_venda"),
        "data_de_vencimento": strict_dmy_date("data_de_vencimento"),
        "data_de_vencimento_original": strict_dmy_date("data_de_vencimento_original"),
        "data_do_ultimo_status": parse_dmy_timestamp("data_do_ultimo_status"),
    }
    for m in RECEIVABLE_MONEY:
        casts[m] = comma_decimal(m)
    return casts


def _receivable_bad(casts: dict[str, Column]) -> dict[str, Column]:
    return {
        name: F.col(name).isNotNull() & (F.col(name) != "") & typed.isNull() for name, typed in casts.items()
    }


def receivable_quarantine(records: DataFrame) -> DataFrame:
    return _quarantine(records, "bank2", _receivable_bad(_receivable_casts()))


def receivables(records: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Typed receivables, one current row per receivable id (greatest file and line wins)."""
    casts = _receivable_casts()
    bad = F.lit(False)
    for cond in _receivable_bad(casts).values():
        bad = bad | cond
    typed = records.where(~bad).select(
        "documento",
        casts["stonecode"].alias("stonecode"),
        "categoria",
        casts["data_da_venda"].alias("datavenda"),
        casts["data_de_vencimento"].alias("datavencimento"),
        casts["data_de_vencimento_original"].alias("datavencimentooriginal"),
        "bandeira",
        "produto",
        casts["stone_id"].alias("stoneid"),
        casts["qtd_de_parcelas"].alias("qtdparcelas"),
        casts["no_da_parcela"].alias("noparcela"),
        casts["valor_bruto"].alias("valorbruto"),
        casts["valor_liquido"].alias("valorliquido"),
        casts["desconto_de_mdr"].alias("descontomdr"),
        casts["desconto_de_antecipacao"].alias("descontoantecipacao"),
        casts["desconto_unificado"].alias("descontounificado"),
        F.col("ultimo_status").alias("ultimostatus"),
        casts["data_do_ultimo_status"].alias("dataultimostatus"),
        "last_file",
        "last_line",
    )
    latest = latest_per_key(typed, ["stoneid"], [F.col("last_file"), F.col("last_line")])
    return latest.drop("last_file", "last_line").select("*", _load_time(load_time))


# ------------------------------------------------------------------ point of sale


def stores(raw_pos: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Flattened stores, the latest snapshot of each id."""
    s = F.from_json("payload", STORE_SCHEMA)
    rows = rawjobs.raw_entity(raw_pos, "lavanderias").select(
        s["id"].alias("_id"), s.alias("s"), "timestampextraction", "fetch_id"
    )
    latest = latest_per_key(rows, ["_id"], [F.col("timestampextraction"), F.col("fetch_id")])
    e = F.col("s.endereco")
    return latest.select(
        F.col("_id").try_cast("bigint").alias("id"),
        F.col("s.nome").alias("nome"),
        F.col("s.empresa").alias("empresa"),
        F.col("s.documentoEmpresa.identificador").alias("cnpj"),
        F.concat_ws(" ", e["logradouro"], e["numero"], e["complemento"]).alias("endereco"),
        e["nomeCidade"].alias("cidade"),
        e["cidade"]["uf"].alias("uf"),
        _load_time(load_time),
    )


def machines(raw_pos: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Every distinct machine version (id, store, name, type) seen in snapshots."""
    m = F.from_json("payload", MACHINE_SCHEMA)
    rows = rawjobs.raw_entity(raw_pos, "maquinas").select(m.alias("m")).select(
        F.col("m.id").try_cast("bigint").alias("id"),
        F.col("m.idLavanderia").try_cast("bigint").alias("idlavanderia"),
        F.col("m.nome").alias("nome"),
        F.col("m.tipo").alias("tipo"),
    )
    return rows.distinct().select("*", _load_time(load_time))


def customers(raw_pos: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One row per customer id; the version with the latest last purchase wins, NULL first."""
    c = F.from_json("payload", CUSTOMER_SCHEMA)
    rows = rawjobs.raw_entity(raw_pos, "clientes").select(c.alias("c"), "timestampextraction", "fetch_id").select(
        F.col("c.id").try_cast("bigint").alias("id"),
        F.col("c.cpf").try_cast("bigint").alias("cpf"),
        F.col("c.nome").alias("nome"),
        F.col("c.email").alias("email"),
        F.col("c.genero").alias("genero"),
        F.col("c.telefone").alias("telefone"),
        parse_iso_timestamp(F.col("c.dataCadastro")).alias("datacadastro"),
        parse_iso_timestamp(F.col("c.primeiraCompra")).alias("primeiracompra"),
        parse_iso_timestamp(F.col("c.ultimaCompra")).alias("ultimacompra"),
        parse_iso_timestamp(F.col("c.dataNascimento")).alias("datanascimento"),
        "timestampextraction",
        "fetch_id",
    )
    order = [*nulls_greatest("ultimacompra"), F.col("timestampextraction"), F.col("fetch_id")]
    latest = latest_per_key(rows, ["id"], order)
    return latest.drop("timestampextraction", "fetch_id").select("*", _load_time(load_time))


def sales(raw_pos: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Every stored sale record typed; time shifted to local (UTC - 3 h)."""
    s = parse_sale("payload")
    rows = rawjobs.raw_entity(raw_pos, "vendas").select(s.alias("s"))
    return rows.select(*typed_sale_columns(F.col("s")), _load_time(load_time))


def sales_latest(raw_pos: DataFrame) -> DataFrame:
    """The latest stored version of each sale, so a revised sale counts once."""
    s = parse_sale("payload")
    rows = rawjobs.raw_entity(raw_pos, "vendas").select(s.alias("s"), *POS_ORDER)
    typed = rows.select(*typed_sale_columns(F.col("s")), *POS_ORDER)
    latest = latest_per_key(typed, ["idvenda"], POS_ORDER)
    return latest.select(*SALE_COLUMNS)


CYCLE_COLUMNS = (
    "idlavanderia",
    "lavanderia",
    "documentoempresa",
    "idvenda",
    "data",
    "status",
    "tipopagamento",
    "bandeiracartao",
    "tipocartao",
    "codigoautorizacaoemissor",
    "coderro",
    "erro",
    "valor",
    "valorsemdesconto",
    "maquina",
    "tiposervico",
    "servico",
    "cpfcliente",
    "nomecliente",
    "telefonecliente",
    "emailcliente",
)


def cycles(raw_pos: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One row per order item of the first stored version of each sale."""
    s = parse_sale("payload")
    rows = rawjobs.raw_entity(raw_pos, "vendas").select(s.alias("s"), *POS_ORDER)
    keyed = rows.select(
        F.col("s.idVenda").alias("_k_sale"),
        F.col("s.data").alias("_k_time"),
        F.col("s.requisicao").alias("_k_request"),
        F.col("s.idLavanderia").alias("_k_store"),
        F.col("s.valor").alias("_k_amount"),
        "s",
        *POS_ORDER,
    )
    keys = ["_k_sale", "_k_time", "_k_request", "_k_store", "_k_amount"]
    first = earliest_per_key(keyed, keys, POS_ORDER)
    items = first.select(F.col("s"), F.explode(F.col("s.pedido.itens")).alias("item"))
    typed = items.select(
        *typed_sale_columns(F.col("s")),
        F.col("item.maquina").alias("maquina"),
        F.col("item.tipoServico").alias("tiposervico"),
        F.col("item.servico").alias("servico"),
    )
    return typed.select(*CYCLE_COLUMNS, _load_time(load_time))


# ------------------------------------------------------------------ entry points over a data folder


def silver_bank1(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated bank 1 statement rows."""
    return bank1(rawjobs.bank1_records(read_table(spark, folder, ACCOUNT_SHEETS)))


def silver_bank3(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bank 3 statement entries."""
    return bank3(rawjobs.bank3_records(read_table(spark, folder, LANDING_LINES)))


def silver_card_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed card statement records."""
    return card_lines(rawjobs.card_records(read_table(spark, folder, CARD_PAGES)))


def silver_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per receivable id."""
    return receivables(rawjobs.receivable_records(read_table(spark, folder, LANDING_LINES)))


def pos_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed API row (not deduplicated): snapshot jobs rank all deliveries by time."""
    return rawjobs.pos_feed_batch(
        read_table(spark, folder, POS_SALES), read_table(spark, folder, POS_CUSTOMERS), read_table(spark, folder, POS_CATALOG)
    )


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    return stores(pos_snapshots(spark, folder))


def silver_machines(spark: SparkSession, folder: str) -> DataFrame:
    return machines(rawjobs.pos_raw(spark, folder))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer; published without the load stamp (the gold dimension adds it)."""
    return customers(pos_snapshots(spark, folder)).drop("datepartition")


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales(rawjobs.pos_raw(spark, folder))


def silver_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    return sales_latest(rawjobs.pos_raw(spark, folder))


def silver_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return cycles(rawjobs.pos_raw(spark, folder))


def quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values refused by the strict casts of silver bank 1 and silver receivables."""
    sheets = rawjobs.bank1_records(read_table(spark, folder, ACCOUNT_SHEETS))
    recs = rawjobs.receivable_records(read_table(spark, folder, LANDING_LINES))
    return bank1_quarantine(sheets).unionByName(receivable_quarantine(recs))
