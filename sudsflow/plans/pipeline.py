"""Whole runs: ingest the landed feeds into raw, then rebuild silver, rules and gold.

Each table is written once to Parquet and read back by the tables that depend
on it, so (for example) silver sales feeds five gold tables without being
recomputed, and the lineage of every stage is cut at a stored table.  Steps run
in dependency order and the run stops at the first failure; a gold table whose
key check fails is refused rather than written.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.operators.constraints import key_violations
from sudsflow.plans import gold, modes, silver
from sudsflow.plans import raw as rawjobs
from sudsflow.plans.rules import validated_rules
from sudsflow.session import new_work_dir
from sudsflow.sources import landing, statements
from sudsflow.sources.tables import (
    ACCOUNT_SHEETS,
    CARD_PAGES,
    CATEGORY_OVERRIDES,
    CATEGORY_RULES,
    CATEGORY_TAXONOMY,
    LANDING_LINES,
    read_table,
)

STEP_SCHEMA = "step int, layer string, table_name string, status string, rows bigint, seconds double, detail string"
# Gold tables whose primary key must hold before they are published.
KEYED_GOLD = {"d_clientes": ["nr_cpfcliente"], "d_maquinas": ["cd_maquina"], "d_voucher": ["cd_voucher"]}


@dataclass
class Run:
    spark: SparkSession
    root: str
    steps: list[tuple] = field(default_factory=list)
    failed: bool = False

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def build(
        self,
        layer: str,
        table: str,
        make: Callable[[], DataFrame],
        keys: Sequence[str] = (),
        sort_by: Sequence[F.Column] = (),
    ) -> None:
        """Compute and write one table unless an earlier step failed; a table that exists is left alone and fails.

        A table with key violations is refused and reported; the run goes on.
        """
        n = len(self.steps) + 1
        if self.failed:
            self.steps.append((n, layer, table, "skipped", None, 0.0, None))
            return
        start = time.perf_counter()
        try:
            df = make()
            if keys:
                bad = key_violations(df, table, list(keys)).first()["violations"]
                if bad:
                    self.steps.append((n, layer, table, "refused", None, time.perf_counter() - start, f"{bad} key violations"))
                    return
            if sort_by:
                df = df.orderBy(*sort_by)
            df.write.parquet(self.path(layer, table))
            rows = self.read(layer, table).count()
            self.steps.append((n, layer, table, "ok", rows, time.perf_counter() - start, None))
        except Exception as exc:  # the first failure stops the run and is reported
            self.failed = True
            self.steps.append((n, layer, table, "failed", None, time.perf_counter() - start, str(exc).splitlines()[0][:300]))

    def build_sql(self, layer: str, table: str, sql: str, args: dict | None = None) -> None:
        """A caller-defined step: SQL over the tables built so far (registered as views by name)."""

        def make() -> DataFrame:
            for (lyr, tbl) in {(s[1], s[2]) for s in self.steps if s[3] == "ok"}:
                self.read(lyr, tbl).createOrReplaceTempView(tbl)
            return self.spark.sql(sql, args=args or {})

        self.build(layer, table, make)

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.steps, STEP_SCHEMA)


def transform(run: Run, raw: Callable[[str], DataFrame], rules_in: dict[str, DataFrame], enforce_keys: bool = True) -> None:
    """Rebuild silver, rules and gold from raw tables given by ``raw(name)``."""
    b = run.build
    r = run.read
    b("silver", "bank1", lambda: silver.bank1(raw("bank1")))
    b("silver", "bank3", lambda: silver.bank3(raw("bank3")))
    b("silver", "bank1_cartoes", lambda: silver.card_lines(raw("bank1_cartao")))
    b("silver", "bank2", lambda: silver.receivables(raw("bank2")))
    b("silver", "lavanderias", lambda: silver.stores(raw("laundry_system")))
    b("silver", "maquinas", lambda: silver.machines(raw("laundry_system")))
    b("silver", "clientes", lambda: silver.customers(raw("laundry_system")))
    b("silver", "vendas", lambda: silver.sales(raw("laundry_system")))
    b("silver", "ciclos", lambda: silver.cycles(raw("laundry_system")))
    b("rules", "regexpadrao", lambda: validated_rules(rules_in["rules"], rules_in["taxonomy"]))
    b("rules", "ajustes_manuais", lambda: rules_in["overrides"], keys=["fingerprint"])
    b("rules", "padronizacao_categorias", lambda: rules_in["taxonomy"], keys=["cd_descricao"])

    def keys(t: str) -> Sequence[str]:
        return KEYED_GOLD.get(t, ()) if enforce_keys else ()

    b("gold", "d_bancos", lambda: gold.banks(r("silver", "bank1"), r("silver", "bank3")))
    b("gold", "d_lavanderias", lambda: gold.stores(r("silver", "lavanderias")))
    b("gold", "d_clientes", lambda: gold.customers(r("silver", "clientes")), keys=keys("d_clientes"))
    b("gold", "d_maquinas", lambda: gold.machines(r("silver", "maquinas")), keys=keys("d_maquinas"))
    b("gold", "d_metodopagamento", lambda: gold.payment_methods(r("silver", "vendas")))
    b("gold", "d_falhas", lambda: gold.failures(r("silver", "vendas")))
    b("gold", "d_voucher", lambda: gold.vouchers(r("silver", "vendas")), keys=keys("d_voucher"))
    b("gold", "d_cupom", lambda: gold.coupons(r("silver", "vendas")))

    def valid_rules() -> DataFrame:
        return r("rules", "regexpadrao").where("valid").select("priority", "pattern", "label")

    def ledger() -> DataFrame:
        entries = gold.ledger_entries(r("silver", "bank1"), r("silver", "bank3"))
        cat = gold.categorise(entries, valid_rules(), r("rules", "ajustes_manuais"), "ledger")
        return gold.ledger_fact(cat, r("rules", "padronizacao_categorias"), r("gold", "d_bancos"))

    def cards() -> DataFrame:
        entries = gold.card_entries(r("silver", "bank1_cartoes"))
        cat = gold.categorise(entries, valid_rules(), r("rules", "ajustes_manuais"), "card")
        return gold.card_fact(cat, r("rules", "padronizacao_categorias"), r("gold", "d_bancos"))

    b("gold", "f_contacorrente", ledger, sort_by=[F.col("dt_transacao").desc_nulls_last()])
    b("gold", "f_faturacartao", cards)
    b(
        "gold",
        "f_vendas",
        lambda: gold.sales_fact(r("silver", "vendas"), r("gold", "d_metodopagamento"), r("gold", "d_cupom"), r("silver", "bank2")),
    )
    b(
        "gold",
        "f_ciclos",
        lambda: gold.cycles_fact(r("silver", "ciclos"), gold.machines(r("silver", "maquinas")), r("gold", "d_metodopagamento")),
    )


def _rule_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "rules": read_table(spark, folder, CATEGORY_RULES),
        "overrides": read_table(spark, folder, CATEGORY_OVERRIDES),
        "taxonomy": read_table(spark, folder, CATEGORY_TAXONOMY),
    }


def _raw_records(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    lines = read_table(spark, folder, LANDING_LINES)
    return {
        "laundry_system": rawjobs.pos_raw(spark, folder),
        "bank1": rawjobs.bank1_records(read_table(spark, folder, ACCOUNT_SHEETS)),
        "bank3": rawjobs.bank3_records(lines),
        "bank2": rawjobs.receivable_records(lines),
        "bank1_cartao": rawjobs.card_records(read_table(spark, folder, CARD_PAGES)),
    }


def transform_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every silver, rules and gold table from the landed data; one report row per table."""
    run = Run(spark, new_work_dir(spark, "warehouse"))
    records = _raw_records(spark, folder)
    transform(run, lambda name: records[name], _rule_tables(spark, folder))
    return run.report()


ENVELOPE_COLUMNS = {
    "bank1": rawjobs.BANK1_COLUMNS,
    "bank3": landing.BANK3_COLUMNS,
    "bank2": landing.RECEIVABLE_COLUMNS,
    "bank1_cartao": statements.RECORD_COLUMNS,
}


def etl_full_run(spark: SparkSession, folder: str, sources: Sequence[str] = rawjobs.RAW_TABLES) -> DataFrame:
    """Choose the mode, ingest each selected source into raw, transform, report per source."""
    root = new_work_dir(spark, "etl")
    layer = rawjobs.RawLayer(spark, f"{root}/raw")
    mode = modes.stored_load_mode(layer).select("mode").first()["mode"]
    records = _raw_records(spark, folder)
    rows = []
    for name in rawjobs.RAW_TABLES:
        if name not in sources:
            rows.append((name, mode, "not_selected", None, None))
            continue
        try:
            batch = records[name] if name == "laundry_system" else rawjobs.envelope(records[name], ENVELOPE_COLUMNS[name])
            result = rawjobs.ingest(layer, name, batch)
            rows.append((name, mode, "success", result.inserted.count(), None))
        except Exception as exc:  # one failing source does not stop the others
            rows.append((name, mode, "failed", None, str(exc).splitlines()[0][:300]))
    run = Run(spark, f"{root}/warehouse")

    def stored(name: str) -> DataFrame:
        df = layer.read(name)
        if df is None:
            raise RuntimeError(f"raw table {name} is empty")
        return df

    transform(run, stored, _rule_tables(spark, folder))
    status = "failed" if run.failed else "success"
    built = sum(1 for s in run.steps if s[3] == "ok")
    problem = next((s[6] for s in run.steps if s[3] in ("failed", "refused")), None)
    rows.append(("transform", mode, status, built, problem))
    summary = spark.createDataFrame(rows, "source string, mode string, status string, inserted bigint, detail string")
    return summary.withColumn("tables_built", F.lit(built))
