"""Questions about the data that people ask before they trust or change a job.

Which keys do the payloads hold, what does each rule decide, which facts point at nothing, which
files were refused, and do the statements' own totals agree with what was loaded?
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.functions.numbers import grouped_money
from sudsflow.functions.text import strip_whitespace
from sudsflow.operators.grid import footer_rows, grid_fields, header_names
from sudsflow.operators.jsonpaths import with_json_paths
from sudsflow.operators.rules import matching_rules, with_validity
from sudsflow.plans import gold, silver
from sudsflow.plans import raw as rawjobs
from sudsflow.session import checkpoint_root
from sudsflow.sources import landing, statements
from sudsflow.sources.tables import ACCOUNT_SHEETS, CARD_PAGES, CATEGORY_OVERRIDES, CATEGORY_RULES, CATEGORY_TAXONOMY, LANDING_LINES, read_table

# ------------------------------------------------------------------ payload keys


def payload_keys(records: DataFrame) -> DataFrame:
    """How many records hold each key with each kind of value, and when the first and last of them came."""
    rows = with_json_paths(records.select("basename", "payload", "timestampextraction"), "payload", "found")
    # outer, since Spark looks for empty lists before a plain inline and would parse each payload twice
    keys = rows.select("basename", "timestampextraction", F.inline_outer("found")).where("path is not null")
    seen = F.col("timestampextraction")
    return keys.groupBy("basename", "path", "kind").agg(F.count("*").alias("records"), F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))


def payload_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value kinds of the stored point-of-sale payloads."""
    return payload_keys(rawjobs.pos_raw(spark, folder))


# ------------------------------------------------------------------ rules


def rule_effects(entries: DataFrame, rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """What each rule matches, decides, leaves to earlier rules, and how often people correct it.

    ``entries`` has ``texto_busca`` and ``cd_transacao``, one row for each transaction.
    """
    rule = ["priority", "pattern", "label"]
    times = entries.groupBy("texto_busca").agg(F.count("*").alias("n"))
    matches = matching_rules(times, "texto_busca", rules)
    order = F.struct(F.col("priority").isNull(), *rule)
    winners = matches.groupBy("texto_busca").agg(F.min_by(F.struct(*rule), order).alias("winner"))
    corrections = overrides.where("label is not null").groupBy(F.col("fingerprint").alias("cd_transacao")).agg(F.collect_set("label").alias("labels"))
    changed = entries.join(corrections, "cd_transacao").join(winners, "texto_busca").where(F.exists("labels", lambda v: v != F.col("winner.label")))
    none = F.lit(0).cast("bigint")
    parts = [
        matches.join(times, "texto_busca").select(*rule, F.col("n").alias("matched"), none.alias("decided"), none.alias("corrected")),
        winners.join(times, "texto_busca").select("winner.*", none.alias("matched"), F.col("n").alias("decided"), none.alias("corrected")),
        changed.select("winner.*", none.alias("matched"), none.alias("decided"), F.lit(1).cast("bigint").alias("corrected")),
        with_validity(rules).select(*rule, none.alias("matched"), none.alias("decided"), none.alias("corrected")),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy(*rule).agg(*(F.sum(c).alias(c) for c in ("matched", "decided", "corrected")))
    return with_validity(sums).select(*rule, "valid", "matched", "decided", (F.col("matched") - F.col("decided")).alias("shadowed"), "corrected")


def rule_effect_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of every categorisation rule on the current ledger and card entries."""
    columns = ("texto_busca", "cd_transacao")
    entries = gold.ledger_entries_query(spark, folder).select(*columns).unionByName(gold.card_entries_query(spark, folder).select(*columns))
    checkpoint_root(spark)
    return rule_effects(entries.checkpoint(), read_table(spark, folder, CATEGORY_RULES), read_table(spark, folder, CATEGORY_OVERRIDES))


# ------------------------------------------------------------------ references

#: Columns of the facts and the dimension and column that each refers to.
SALE_REFERENCES = {
    "cd_lavanderia": ("gold_stores", "cd_lavanderia"),
    "nr_cpfcliente": ("gold_customers", "nr_cpfcliente"),
    "cd_modalidadepagamento": ("gold_payment_methods", "cd_modalidadepagamento"),
    "cd_erro": ("gold_failures", "cd_erroapi"),
}
ENTRY_REFERENCES = {"cd_banco": ("gold_banks", "cd_banco"), "cd_detalhetransacao": ("category_taxonomy", "cd_descricao")}
REFERENCES = {
    "gold_sales": {**SALE_REFERENCES, "cd_cupom": ("gold_coupons", "cd_cupom"), "cd_voucher": ("gold_vouchers", "cd_voucher")},
    "gold_cycles": {**SALE_REFERENCES, "cd_maquina": ("gold_machines", "cd_maquina")},
    "gold_ledger": ENTRY_REFERENCES,
    "gold_card_purchases": ENTRY_REFERENCES,
}


def reference_counts(tables: dict[str, DataFrame], references: dict[str, dict[str, tuple[str, str]]] = REFERENCES) -> DataFrame:
    """Rows of each fact whose key is NULL, in no dimension row, or in several.

    The keys of all references are counted in one table, so the facts meet the dimensions in one join of distinct keys.
    """

    def keys(table: str, columns: dict[str, Column], name: str) -> DataFrame:
        named = F.array(*(F.struct(F.lit(label).alias("reference"), value.cast("string").alias("key")) for label, value in columns.items()))
        return tables[table].select(F.inline(named)).groupBy("reference", "key").agg(F.count("*").alias(name))

    targets = sorted({target for columns in references.values() for target in columns.values()})
    facts = reduce(DataFrame.unionByName, (keys(fact, {f"{fact}.{c}.{t[0]}": F.col(c) for c, t in columns.items()}, "n") for fact, columns in references.items()))
    dimensions = reduce(DataFrame.unionByName, (keys(table, {table: F.col(column)}, "rows") for table, column in targets))
    split = F.split("reference", r"\.")
    facts = facts.select(split[0].alias("fact"), split[1].alias("column_name"), split[2].alias("reference"), "key", "n")
    joined = facts.join(dimensions, ["reference", "key"], "left")
    count = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")
    known = F.col("key").isNotNull()
    counts = joined.groupBy("fact", "column_name", F.col("reference").alias("dimension")).agg(
        F.sum("n").alias("fact_rows"), count(~known).alias("null_keys"), count(known & F.col("rows").isNull()).alias("orphans"), count(F.col("rows") > 1).alias("ambiguous")
    )
    every = tables[next(iter(references))].sparkSession.createDataFrame([(f, c, t[0]) for f, columns in references.items() for c, t in columns.items()], "fact string, column_name string, dimension string")
    return every.join(counts, every.columns, "left").na.fill(0)


def check_fact_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts whose keys find no dimension row, or several."""
    checkpoint_root(spark)
    pos = rawjobs.pos_raw(spark, folder).checkpoint()
    sales = silver.sales(pos).checkpoint()
    banks = [silver.silver_bank1(spark, folder).checkpoint(), silver.silver_bank3(spark, folder).checkpoint()]
    rules, overrides, taxonomy = (read_table(spark, folder, name) for name in (CATEGORY_RULES, CATEGORY_OVERRIDES, CATEGORY_TAXONOMY))
    receivables = silver.receivables(rawjobs.receivable_records(read_table(spark, folder, LANDING_LINES)))
    methods, coupons, machines, bank_dim = gold.payment_methods(sales), gold.coupons(sales), gold.machines(silver.machines(pos)), gold.banks(*banks)
    return reference_counts(
        {
            "gold_stores": gold.gold_stores(spark, folder),
            "gold_customers": gold.gold_customers(spark, folder),
            "gold_payment_methods": methods,
            "gold_failures": gold.failures(sales),
            "gold_coupons": coupons,
            "gold_vouchers": gold.vouchers(sales),
            "gold_machines": machines,
            "gold_banks": bank_dim,
            "category_taxonomy": taxonomy,
            "gold_sales": gold.sales_fact(sales, methods, coupons, receivables),
            "gold_cycles": gold.cycles_fact(silver.cycles(pos), machines, methods),
            "gold_ledger": gold.ledger_fact(gold.categorise(gold.ledger_entries(*banks), rules, overrides, "ledger"), taxonomy, bank_dim),
            "gold_card_purchases": gold.card_fact(gold.categorise(gold.card_entries_query(spark, folder), rules, overrides, "card"), taxonomy, bank_dim),
        }
    )


# ------------------------------------------------------------------ refused files


def refused_files(sheets: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Files that gave no record, each with the first reason that holds."""
    name = F.lower("file_name")
    source = F.when(name.contains("bank3"), "bank3").when(name.startswith("recebimentos"), "bank2")
    first = F.min_by("line", "line_no")
    landed = lines.groupBy("file_name").agg(first.alias("first")).withColumn("source", source)
    entries, headless = landing.bank3_parse(lines)
    giving = entries.select("file_name").unionByName(landing.receivable_records(lines).select("file_name")).distinct().withColumn("gives", F.lit(True))
    headless = headless.select("file_name", F.lit(True).alias("headless"))
    page = F.regexp_replace("first", r"^[\s﻿]+", "").startswith("<")
    reason = (
        F.when(landing.is_partial("file_name"), "partial")
        .when(F.col("source").isNull(), "unknown_source")
        .when((F.col("source") == "bank2") & page, "html")
        .when((F.col("source") == "bank3") & F.col("headless"), "no_header")
        .when(F.col("gives").isNull(), "no_records")
    )
    checked = landed.join(giving, "file_name", "left").join(headless, "file_name", "left").select("source", "file_name", reason.alias("reason")).where("reason is not null")

    def without_records(files: DataFrame, found: DataFrame, label: str) -> DataFrame:
        left = files.select("file_name").distinct().join(found, "file_name", "left_anti")
        return left.select(F.lit(label).alias("source"), "file_name", F.lit("no_records").alias("reason"))

    rows = grid_fields(sheets, {"data": ("data",)}).select("file_name")
    purchases = statements.extract_purchases(pages).select(F.col("arquivo").alias("file_name"))
    return checked.unionByName(without_records(sheets, rows, "bank1")).unionByName(without_records(pages, purchases, "bank1_cartao"))


def refused_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every received file that ingestion refused or that gave no record."""
    return refused_files(*(read_table(spark, folder, name) for name in (ACCOUNT_SHEETS, LANDING_LINES, CARD_PAGES)))


# ------------------------------------------------------------------ totals of bank 1 exports


def statement_totals(sheets: DataFrame) -> DataFrame:
    """Totals that each export states below its entries, totals of what was loaded from it, and the difference."""
    money = "decimal(18,2)"
    footer = footer_rows(sheets).where(F.lower(strip_whitespace(F.get("cells", 0))) == "total")
    stated = footer.groupBy("file_name").agg(F.min_by(F.struct("cells", "header"), "row_no").alias("t"))
    names = stated.select("file_name", F.col("t.cells").alias("cells"), header_names(F.col("t.header")).alias("names"))

    def below(column: str) -> Column:
        places = [F.array_position("names", F.lit(n)) for n in (column, rawjobs.BANK1_SPELLINGS[column])]
        return grouped_money(F.coalesce(*(F.when(p > 0, F.get("cells", (p - 1).cast("int"))) for p in places)), money)

    stated = names.select("file_name", below("debito").alias("stated_debit"), below("credito").alias("stated_credit"))
    loaded = silver.bank1(rawjobs.bank1_rows(sheets), keep=["file_name"]).groupBy("file_name").agg(
        F.sum(F.col("debito").cast(money)).alias("debit"), F.sum(F.col("credito").cast(money)).alias("credit")
    )
    files = sheets.select("file_name").distinct().join(stated, "file_name", "left").join(loaded, "file_name", "left")
    columns = []
    for side in ("debit", "credit"):
        sum_of = F.coalesce(F.col(side), F.lit(0)).cast(money)
        columns += [F.col(f"stated_{side}"), sum_of.alias(f"loaded_{side}"), (F.col(f"stated_{side}") - sum_of).cast(money).alias(f"lost_{side}")]
    return files.select("file_name", *columns)


def statement_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Money that bank 1 exports state but that didn't reach the silver table."""
    return statement_totals(read_table(spark, folder, ACCOUNT_SHEETS))
