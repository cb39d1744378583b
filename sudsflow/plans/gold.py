"""Gold layer: the star schema (8 dimensions, 4 facts) and the entry tables it classifies.

Small, fixed-size tables (taxonomy, the bank dimension) are broadcast
explicitly.  Dimensions derived from sales (payment methods, coupons) and the
override table grow with the data, so their joins are left to adaptive
execution, which broadcasts them only when their measured size is small.  The
one large-to-large join, sales to receivables, is a shuffled join whose NULL
and empty keys are spread over the cluster instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.hashing import fingerprint
from sudsflow.functions.numbers import shortest_decimal_text
from sudsflow.functions.text import canonical_text, search_text
from sudsflow.operators.keys import ordered_key
from sudsflow.operators.rules import first_matching_rule, ranked_rules, rule_chain
from sudsflow.plans import raw as rawjobs
from sudsflow.plans import silver
from sudsflow.plans.rules import REVIEW_LABEL, override_labels
from sudsflow.session import checkpoint_root
from sudsflow.sources.pos import settlement_key_from_request
from sudsflow.sources.tables import (
    CATEGORY_OVERRIDES,
    CATEGORY_RULES,
    CATEGORY_TAXONOMY,
    LANDING_LINES,
    read_table,
)

# Business exceptions of the ledger classification (labels must exist in the taxonomy).
INTERNAL_TEST_LABEL = "Ciclo Interno Lavanderia"
TRANSFER_FEE_LABEL = "Tarifa DOC/TED"
INTERNET_LABEL = "Conta de Internet"
PIX_REVERSAL_LABEL = "Estorno ciclos PIX"
CUSTOMER_PIX_LABELS = ("Pagamento de Cliente via PIX", "Estorno para Cliente via PIX")
# Amount from which a PIX label needs a human look.
PIX_REVIEW_THRESHOLD = 80
# Card lines that pay the invoice itself by automatic debit; not purchases.
INVOICE_PAYMENT_TEXT = "Pag de Fatura Via Deb Aut"
NO_VOUCHER_CATEGORY = "Voucher não cadastrado no sistema"
INSTALMENT_SUFFIX = r" - (\d+)/(\d+)$"


# ------------------------------------------------------------------ entries


def money_in(credit: str, debit: str) -> Column:
    """What an entry adds to the account, to the cent; a missing side is 0."""
    return F.coalesce(F.col(credit).cast("decimal(18,2)"), F.lit(0)) - F.coalesce(F.col(debit).cast("decimal(18,2)"), F.lit(0))


def ledger_entries(bank1: DataFrame, bank3: DataFrame, with_net: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Both account statements as one ledger with search text and override fingerprint.

    Columns to ``keep``, such as the file of a row, are passed on from both.

    ``with_net`` adds ``vl_liquido``, credit minus debit: ``vl_transacao`` has no sign and is NULL where
    a credit of bank 3 comes without a debit.
    """

    def part(c: Column) -> Column:
        return F.coalesce(F.trim(c), F.lit(""))

    b1 = bank1.select(
        *keep,
        F.col("ds_banco"),
        F.col("datatransacao").alias("dt_transacao"),
        F.coalesce("debito", "credito").alias("vl_transacao"),
        F.col("debito").isNotNull().alias("fl_debito"),
        search_text(F.concat_ws(" ", part(F.col("documento")), part(F.col("historico")), part(F.col("descricao")))).alias(
            "texto_busca"
        ),
        search_text(F.trim("historico")).alias("ds_historico"),
        F.lit(None).cast("string").alias("ds_descricao_origem"),
        F.col("saldo"),
        *([money_in("credito", "debito").alias("vl_liquido")] if with_net else []),
    )
    b3 = bank3.select(
        *keep,
        F.col("ds_banco"),
        F.col("datatransacao").alias("dt_transacao"),
        F.when(F.col("saida") == 0, F.col("entrada")).otherwise(F.col("saida")).alias("vl_transacao"),
        (F.col("saida") != 0).alias("fl_debito"),
        search_text(F.concat(part(F.col("titulo")), F.lit(" "), part(F.col("descricao")), F.lit(" "))).alias("texto_busca"),
        F.lit(None).cast("string").alias("ds_historico"),
        search_text(F.trim("descricao")).alias("ds_descricao_origem"),
        F.col("saldo_do_dia").alias("saldo"),
        *([money_in("entrada", "saida").alias("vl_liquido")] if with_net else []),
    )
    entries = b1.unionByName(b3)
    cd = fingerprint(
        F.col("dt_transacao").cast("string"),
        shortest_decimal_text("vl_transacao"),
        F.when(F.col("fl_debito"), F.lit("True")).otherwise(F.lit("False")),
        canonical_text("texto_busca"),
        shortest_decimal_text("saldo"),
    )
    return entries.withColumn("cd_transacao", cd)


def card_entries(card_lines: DataFrame) -> DataFrame:
    """Card purchases with instalments split, search text and purchase fingerprint."""
    lines = card_lines.where(F.col("descricao").isNotNull() & ~F.col("descricao").contains(INVOICE_PAYMENT_TEXT))
    parcelado = F.col("descricao").rlike(INSTALMENT_SUFFIX)
    bare = F.regexp_replace("descricao", INSTALMENT_SUFFIX, "")

    def part(c: Column) -> Column:
        return F.coalesce(F.trim(c), F.lit(""))

    text = search_text(F.concat_ws(" ", part(F.col("portador")), part(F.col("cartao")), part(bare)))
    out = lines.select(
        F.col("ds_banco"),
        F.col("data_transacao").alias("dt_transacao"),
        F.col("dt_vencimento_fatura").alias("dt_fatura"),
        F.col("portador").alias("ds_portador"),
        F.col("cartao").try_cast("int").alias("nr_cartao"),
        F.col("valores_extraidos").cast("double").alias("vl_transacao"),
        parcelado.alias("fl_parcelado"),
        F.when(parcelado, F.regexp_extract("descricao", INSTALMENT_SUFFIX, 1).try_cast("int")).otherwise(1).alias("nr_parcela"),
        F.when(parcelado, F.regexp_extract("descricao", INSTALMENT_SUFFIX, 2).try_cast("int"))
        .otherwise(1)
        .alias("nr_totalparcelas"),
        text.alias("texto_busca"),
    )
    return out.withColumn(
        "cd_transacao", fingerprint(F.col("dt_transacao").cast("string"), canonical_text("texto_busca"))
    )


# ------------------------------------------------------------------ classification


def ledger_category(entries: DataFrame) -> Column:
    """Category of a ledger entry carrying ``override`` and ``rule`` columns."""
    override = F.col("override")
    candidate = F.coalesce(override, F.col("rule.ds_categoria"))
    amount = F.col("vl_transacao")
    return (
        F.when(F.col("texto_busca").contains("deb cartao") & (amount == 0.01), F.lit(INTERNAL_TEST_LABEL))
        .when(
            override.isNull() & F.col("fl_debito") & (F.col("ds_historico") == "doc/tedinternet") & (amount == 8),
            F.lit(TRANSFER_FEE_LABEL),
        )
        .when(override.isNull() & (F.col("ds_descricao_origem") == "net servicos"), F.lit(INTERNET_LABEL))
        .when((candidate == PIX_REVERSAL_LABEL) & (amount >= PIX_REVIEW_THRESHOLD), F.lit(REVIEW_LABEL))
        .when(candidate.isNull(), F.lit(REVIEW_LABEL))
        .otherwise(candidate)
    )


def card_category(entries: DataFrame) -> Column:
    candidate = F.coalesce(F.col("override"), F.col("rule.ds_categoria"))
    return (
        F.when(candidate.isin(*CUSTOMER_PIX_LABELS) & (F.col("vl_transacao") >= PIX_REVIEW_THRESHOLD), F.lit(REVIEW_LABEL))
        .when(candidate.isNull(), F.lit(REVIEW_LABEL))
        .otherwise(candidate)
    )


def categorise(entries: DataFrame, rules: DataFrame, overrides: DataFrame, kind: str) -> DataFrame:
    """Attach ``override``, ``rule`` and ``category`` to ledger or card entries."""
    with_override = entries.join(
        override_labels(overrides).withColumnRenamed("fingerprint", "cd_transacao"), "cd_transacao", "left"
    )
    with_rule = first_matching_rule(with_override, "texto_busca", rules)
    category = ledger_category(with_rule) if kind == "ledger" else card_category(with_rule)
    return with_rule.withColumn("category", category)


def attach_taxonomy_key(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``cd_detalhetransacao`` per matching taxonomy label; a repeated label fans out, none gives NULL."""
    tax = taxonomy.select(F.col("descricao").alias("category"), F.col("cd_descricao").alias("cd_detalhetransacao"))
    return df.join(F.broadcast(tax), "category", "left")


# ------------------------------------------------------------------ dimensions


def banks(bank1: DataFrame, bank3: DataFrame) -> DataFrame:
    """Bank dimension: bank names numbered in binary order."""
    names = bank1.select("ds_banco").unionByName(bank3.select("ds_banco")).distinct()
    return ordered_key(names, [F.col("ds_banco").asc_nulls_last()], "cd_banco").select("cd_banco", "ds_banco")


def stores(stores_silver: DataFrame) -> DataFrame:
    return stores_silver.select(
        F.col("id").alias("cd_lavanderia"), F.col("nome").alias("ds_lavanderia"), F.col("cnpj").alias("cd_cnpj")
    )


def customers(customers_silver: DataFrame) -> DataFrame:
    return customers_silver.select(
        F.col("cpf").alias("nr_cpfcliente"),
        F.col("nome").alias("ds_nome"),
        F.col("email").alias("ds_email"),
        F.col("genero").alias("ds_genero"),
        F.col("telefone").alias("ds_telefone"),
        F.col("datanascimento").cast("date").alias("dt_nascimento"),
        F.col("datacadastro").cast("date").alias("dt_cadastro"),
        "datepartition",
    )


def machines(machines_silver: DataFrame) -> DataFrame:
    return machines_silver.select(
        F.col("id").alias("cd_maquina"),
        F.col("idlavanderia").alias("cd_lavanderia"),
        F.col("nome").alias("ds_maquina"),
        F.col("tipo").alias("ds_servico"),
    )


def payment_methods(sales: DataFrame) -> DataFrame:
    """Payment type x card brand x card type, numbered by first sale date, then the texts."""
    groups = sales.groupBy(
        F.col("tipopagamento").alias("ds_tipo"),
        F.col("bandeiracartao").alias("ds_bandeiracartao"),
        F.col("tipocartao").alias("ds_tipopagamento"),
    ).agg(F.min(F.to_date("data")).alias("first_seen"))
    order = [
        F.col("first_seen").asc_nulls_last(),
        F.col("ds_tipo").asc_nulls_last(),
        F.col("ds_bandeiracartao").asc_nulls_last(),
        F.col("ds_tipopagamento").asc_nulls_last(),
    ]
    return ordered_key(groups, order, "cd_modalidadepagamento").select(
        "cd_modalidadepagamento", "ds_tipo", "ds_bandeiracartao", "ds_tipopagamento"
    )


def failures(sales: DataFrame) -> DataFrame:
    """Distinct (API error code, message) of failed sales, numbered by code then message."""
    failed = sales.where((F.col("status") == "FALHA") & F.col("coderro").isNotNull() & (F.col("coderro") != ""))
    members = failed.select(
        F.col("coderro").try_cast("int").alias("cd_erroapi"), F.col("erro").alias("ds_erro")
    ).distinct()
    order = [F.col("cd_erroapi").asc_nulls_last(), F.col("ds_erro").asc_nulls_last()]
    return ordered_key(members, order, "cd_erro").select("cd_erro", "cd_erroapi", "ds_erro")


def vouchers(sales: DataFrame) -> DataFrame:
    used = sales.where(F.col("voucher").isNotNull() & (F.col("voucher") != ""))
    return used.select(
        F.col("voucher").alias("cd_voucher"),
        F.coalesce("nomecategoriavoucher", F.lit(NO_VOUCHER_CATEGORY)).alias("ds_nome"),
    ).distinct()


def coupons(sales: DataFrame) -> DataFrame:
    members = sales.where(F.col("cupom").isNotNull()).select(F.col("cupom").alias("ds_cupom")).distinct()
    return ordered_key(members, [F.col("ds_cupom").asc()], "cd_cupom").select("cd_cupom", "ds_cupom")


# ------------------------------------------------------------------ facts


def _payment_join(facts: DataFrame, methods: DataFrame) -> DataFrame:
    m = methods.select(
        F.lower(F.trim("ds_tipo")).alias("_m_tipo"),
        F.col("ds_bandeiracartao").alias("_m_brand"),
        F.col("ds_tipopagamento").alias("_m_card"),
        "cd_modalidadepagamento",
    )
    cond = (
        (F.lower(F.trim(facts["tipopagamento"])) == m["_m_tipo"])
        & facts["bandeiracartao"].eqNullSafe(m["_m_brand"])
        & facts["tipocartao"].eqNullSafe(m["_m_card"])
    )
    return facts.join(m, cond, "left").drop("_m_tipo", "_m_brand", "_m_card")


def sales_fact(sales: DataFrame, methods: DataFrame, coupon_dim: DataFrame, receivables: DataFrame) -> DataFrame:
    """Each sale with payment method, coupon and the matching receivable's settlement."""
    with_method = _payment_join(sales, methods)
    c = coupon_dim.select(F.lower(F.trim("ds_cupom")).alias("_coupon"), F.lit(True).alias("_used"), "cd_cupom")
    # most sales have no coupon: they are spread by sale id, and the flag keeps them from matching
    coupon = F.lower(F.trim("cupom"))
    keyed = with_method.withColumn("_used", coupon.isNotNull()).withColumn("_coupon", F.coalesce(coupon, F.col("idvenda").cast("string")))
    with_coupon = keyed.join(c, ["_coupon", "_used"], "left").drop("_coupon", "_used")
    # Sales without a request id (cash, PIX) cannot match; give them a key no receivable has,
    # spread by sale id, so they do not pile up in one shuffle partition.
    request = settlement_key_from_request(F.col("requisicao"))
    key = F.when(request.isNull() | (request == ""), F.concat(F.lit("~"), F.col("idvenda").cast("string"))).otherwise(request)
    left = with_coupon.withColumn("_settle", key)
    r = receivables.select(
        F.col("stoneid").cast("string").alias("_settle"),
        "datavencimento",
        "ultimostatus",
        "descontomdr",
        "valorliquido",
    )
    joined = left.join(r, "_settle", "left")
    return joined.select(
        F.col("data").alias("dh_venda"),
        F.col("datavencimento").alias("dt_compensacaopagamento"),
        F.col("ultimostatus").alias("ds_statuspagamento"),
        F.col("idvenda").alias("cd_venda"),
        F.col("idlavanderia").alias("cd_lavanderia"),
        (F.col("status") == "SUCESSO").alias("fl_status"),
        F.col("cpfcliente").try_cast("bigint").alias("nr_cpfcliente"),
        "cd_modalidadepagamento",
        F.nullif(F.col("coderro"), F.lit("")).try_cast("int").alias("cd_erro"),
        "cd_cupom",
        F.nullif(F.col("voucher"), F.lit("")).alias("cd_voucher"),
        F.col("valor").alias("vl_bruto"),
        F.col("descontomdr").alias("vl_custooperacional"),
        F.col("valorsemdesconto").alias("vl_brutosemdesconto"),
        F.col("valorliquido").alias("vl_liquido"),
        F.col("datepartition").alias("dt_partition"),
    )


def cycles_fact(cycles: DataFrame, machine_dim: DataFrame, methods: DataFrame) -> DataFrame:
    """Each machine cycle with machine and payment-method keys."""
    m = machine_dim.select(
        F.col("cd_lavanderia").alias("_m_store"),
        F.lower(F.trim("ds_maquina")).alias("_m_name"),
        F.lower(F.trim("ds_servico")).alias("_m_service"),
        "cd_maquina",
    )
    cond = (
        (cycles["idlavanderia"] == m["_m_store"])
        & (F.lower(F.trim(cycles["maquina"])) == m["_m_name"])
        & (F.lower(F.trim(cycles["tiposervico"])) == m["_m_service"])
    )
    with_machine = cycles.join(m, cond, "left")
    with_method = _payment_join(with_machine, methods)
    return with_method.select(
        F.col("data").alias("dh_ciclo"),
        F.col("idvenda").alias("cd_venda"),
        F.col("idlavanderia").alias("cd_lavanderia"),
        F.col("cd_maquina").cast("int").alias("cd_maquina"),
        (F.col("status") == "SUCESSO").alias("fl_status"),
        F.nullif(F.col("coderro"), F.lit("")).try_cast("int").alias("cd_erro"),
        "cd_modalidadepagamento",
        F.col("cpfcliente").try_cast("bigint").alias("nr_cpfcliente"),
    )


def ledger_fact(categorised: DataFrame, taxonomy: DataFrame, bank_dim: DataFrame) -> DataFrame:
    with_tax = attach_taxonomy_key(categorised, taxonomy)
    with_bank = with_tax.join(F.broadcast(bank_dim), "ds_banco", "left")
    return with_bank.select(
        "cd_transacao",
        "cd_banco",
        "dt_transacao",
        "fl_debito",
        "cd_detalhetransacao",
        F.col("vl_transacao").cast("decimal(14,2)").alias("vl_transacao"),
    )


def card_fact(categorised: DataFrame, taxonomy: DataFrame, bank_dim: DataFrame) -> DataFrame:
    with_tax = attach_taxonomy_key(categorised, taxonomy)
    with_bank = with_tax.join(F.broadcast(bank_dim), "ds_banco", "left")
    return with_bank.select(
        "cd_transacao",
        "cd_banco",
        "ds_portador",
        "nr_cartao",
        "dt_transacao",
        "dt_fatura",
        "fl_parcelado",
        "nr_parcela",
        "nr_totalparcelas",
        (F.col("vl_transacao") > 0).alias("fl_debito"),
        "cd_detalhetransacao",
        "vl_transacao",
    )


# ------------------------------------------------------------------ entry points over a data folder


def _bank_silver(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return silver.silver_bank1(spark, folder), silver.silver_bank3(spark, folder)


def ledger_entries_query(spark: SparkSession, folder: str, with_net: bool = False) -> DataFrame:
    b1, b3 = _bank_silver(spark, folder)
    return ledger_entries(b1, b3, with_net)


def card_entries_query(spark: SparkSession, folder: str) -> DataFrame:
    return card_entries(silver.silver_card_lines(spark, folder))


def categorised_ledger(spark: SparkSession, folder: str, with_net: bool = False) -> DataFrame:
    return categorise(
        ledger_entries_query(spark, folder, with_net),
        read_table(spark, folder, CATEGORY_RULES),
        read_table(spark, folder, CATEGORY_OVERRIDES),
        "ledger",
    )


def categorised_cards(spark: SparkSession, folder: str) -> DataFrame:
    return categorise(
        card_entries_query(spark, folder),
        read_table(spark, folder, CATEGORY_RULES),
        read_table(spark, folder, CATEGORY_OVERRIDES),
        "card",
    )


def first_matching_rule_query(spark: SparkSession, folder: str, strategy: str = "chain") -> DataFrame:
    """Best valid rule for every distinct search text of the ledger and card entries."""
    texts = (
        ledger_entries_query(spark, folder)
        .select("texto_busca")
        .unionByName(card_entries_query(spark, folder).select("texto_busca"))
        .distinct()
    )
    rules = read_table(spark, folder, CATEGORY_RULES)
    if strategy == "chain":
        matched = texts.withColumn("rule", rule_chain(F.col("texto_busca"), ranked_rules(rules)))
    else:
        matched = first_matching_rule(texts, "texto_busca", rules, strategy="join")
    return matched.select("texto_busca", "rule.nr_prioridade", "rule.ds_regex", "rule.ds_categoria")


def gold_banks(spark: SparkSession, folder: str) -> DataFrame:
    b1, b3 = _bank_silver(spark, folder)
    return banks(b1, b3)


def gold_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Current-account fact: every ledger entry categorised."""
    checkpoint_root(spark)
    # the entries also name the banks to number: parse the statements once
    entries = categorised_ledger(spark, folder).checkpoint(eager=True)
    return ledger_fact(entries, read_table(spark, folder, CATEGORY_TAXONOMY), banks(entries, entries))


def gold_card_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Card-invoice fact: every card purchase categorised."""
    b1, b3 = _bank_silver(spark, folder)
    return card_fact(categorised_cards(spark, folder), read_table(spark, folder, CATEGORY_TAXONOMY), banks(b1, b3))


def gold_stores(spark: SparkSession, folder: str) -> DataFrame:
    return stores(silver.silver_stores(spark, folder))


def gold_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers(silver.customers(silver.pos_snapshots(spark, folder)))


def gold_machines(spark: SparkSession, folder: str) -> DataFrame:
    return machines(silver.silver_machines(spark, folder))


def gold_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return payment_methods(silver.silver_sales(spark, folder))


def gold_failures(spark: SparkSession, folder: str) -> DataFrame:
    return failures(silver.silver_sales(spark, folder))


def gold_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    return vouchers(silver.silver_sales(spark, folder))


def gold_coupons(spark: SparkSession, folder: str) -> DataFrame:
    return coupons(silver.silver_sales(spark, folder))


def gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact with payment method, coupon and settlement."""
    pos = rawjobs.pos_raw(spark, folder)
    checkpoint_root(spark)
    # silver sales feeds the fact and two of its dimensions: compute it once
    s = silver.sales(pos).checkpoint(eager=True)
    recv = silver.receivables(rawjobs.receivable_records(read_table(spark, folder, LANDING_LINES)))
    return sales_fact(s, payment_methods(s), coupons(s), recv)


def gold_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Machine-cycle fact with machine and payment-method keys."""
    pos = rawjobs.pos_raw(spark, folder)
    s = silver.sales(pos)
    return cycles_fact(silver.cycles(pos), machines(silver.machines(pos)), payment_methods(s))


