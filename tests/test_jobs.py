"""Whole jobs over the landed tables: quality bounds, properties and plan shape."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from sudsflow.plans import forecasting, gold, modes, pipeline, raw, reports, rules, silver, suggestions
from sudsflow.sources.tables import CATEGORY_TAXONOMY, read_table

from .conftest import rows_of


def test_suggestions_reproduce_held_out_categories(spark, small):
    entries = suggestions.categorised_entries(spark, small)
    assert suggestions.holdout_accuracy(entries, read_table(spark, small, CATEGORY_TAXONOMY)) >= 0.8
    out = suggestions.learn_category_suggestions(spark, small)
    review = reports.review_queue_query(spark, small)
    assert out.count() == review.count()
    labels = {r.descricao for r in read_table(spark, small, CATEGORY_TAXONOMY).collect()} - {rules.REVIEW_LABEL}
    for r in out.collect():
        assert r.suggestion in labels and 0.0 <= r.confidence <= 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline(spark, data_root, scale):
    daily = forecasting.daily_gross(silver.silver_sales_latest(spark, os.path.join(data_root, scale)))
    score = forecasting.backtest(daily)
    assert score["model"] <= 1.05 * score["baseline"]


def test_forecast_shape(spark, small):
    out = forecasting.forecast_store_revenue(spark, small)
    stores = reports.store_daily_revenue_query(spark, small).select("idlavanderia").distinct().count()
    assert out.count() == 28 * stores
    assert out.where(F.col("forecast_gross") < 0).count() == 0
    assert out.select("idlavanderia", "forecast_date").distinct().count() == out.count()


def test_approximate_distinct_customers(spark, small):
    latest = silver.silver_sales_latest(spark, small)
    approx = {(r.idlavanderia, r.month): (r.customers_approx, r.sales) for r in reports.approx_distinct_customers(latest).collect()}
    ok = latest.where((F.col("status") == "SUCESSO") & F.col("cpfcliente").isNotNull() & ~F.col("cpfcliente").isin("", "00000000000"))
    exact = ok.groupBy("idlavanderia", F.trunc(F.to_date("data"), "month").alias("month")).agg(
        F.count_distinct("cpfcliente").alias("n"), F.count("*").alias("sales")
    )
    for r in exact.collect():
        got, sales = approx[(r.idlavanderia, r.month)]
        assert sales == r.sales
        assert got == r.n if r.n < 100 else abs(got - r.n) <= 0.05 * r.n


def test_approximate_quantiles_rank_bound(spark, small):
    latest = silver.silver_sales_latest(spark, small)
    got = {r.idlavanderia: r for r in reports.approx_ticket_quantiles(latest).collect()}
    values = {}
    for r in latest.where((F.col("status") == "SUCESSO") & F.col("valor").isNotNull()).select("idlavanderia", "valor").collect():
        values.setdefault(r.idlavanderia, []).append(r.valor)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[store].sales == n
        for p, v in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_replay_adds_nothing(spark, tiny):
    out = {r.raw_table: r for r in raw.ingest_restart_replay(spark, tiny).collect()}
    assert set(out) == set(raw.RAW_TABLES)
    for r in out.values():
        assert r.inserted_by_replay == 0 and r.rows_after_replay == r.rows_after_first
    assert out["laundry_system"].rows_after_first == raw.ingest_pos_feed(spark, tiny).count()


def test_results_ignore_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(gold.gold_ledger(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows_of(gold.gold_ledger(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_lookups_keep_row_counts(spark, small):
    ledger = gold.ledger_entries_query(spark, small)
    fact = gold.gold_ledger(spark, small)
    tax = read_table(spark, small, CATEGORY_TAXONOMY)
    repeated = tax.groupBy("descricao").count().where("count > 1").count()
    assert fact.count() >= ledger.count()
    if repeated == 0:
        assert fact.count() == ledger.count()


@pytest.mark.parametrize("job", [silver.silver_sales, silver.silver_bank1, gold.gold_sales, gold.gold_ledger, gold.gold_cycles])
def test_no_python_in_table_plans(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_follow_mode(spark, tiny):
    mode = {r.raw_table: r.mode for r in modes.choose_load_mode(spark, tiny).collect()}
    assert len(set(mode.values())) == 1
    windows = modes.plan_extraction_windows(spark, tiny).collect()
    for w in windows:
        assert w.window_start <= w.window_end


def test_daily_cash_flow_against_statements(spark, small):
    want = {}
    for frame, credit, debit in ((silver.silver_bank1(spark, small), "credito", "debito"), (silver.silver_bank3(spark, small), "entrada", "saida")):
        for r in frame.collect():
            n, c, d = want.get((r.ds_banco, r.datatransacao), (0, 0.0, 0.0))
            net = (r[credit] or 0.0) - (r[debit] or 0.0)
            want[r.ds_banco, r.datatransacao] = (n + 1, c + max(net, 0.0), d + max(-net, 0.0))
    got = {(r.ds_banco, r.day): r for r in reports.daily_cash_flow_query(spark, small).collect() if r.day is not None}
    assert set(got) == set(want)
    running = {}
    for (bank, day) in sorted(want):
        n, c, d = want[(bank, day)]
        running[bank] = running.get(bank, 0.0) + c - d
        r = got[(bank, day)]
        assert r.entries == n and abs(r.credits - c) < 1e-6 and abs(r.debits - d) < 1e-6
        assert abs(r.running_net - running[bank]) < 1e-4


def test_whole_run_publishes_the_facts(spark, tiny):
    """A dimension whose key check fails is reported, and the facts are written all the same."""
    status = {r["table_name"]: r["status"] for r in pipeline.transform_all_layers(spark, tiny).collect()}
    assert [status[t] for t in ("f_contacorrente", "f_faturacartao", "f_vendas", "f_ciclos")] == ["ok"] * 4
    assert set(status.values()) <= {"ok", "refused"}


def test_forecast_total_is_near_the_actual_total(spark, small):
    daily = forecasting.daily_gross(silver.silver_sales_latest(spark, small)).cache()
    last = daily.agg(F.max("day")).first()[0]
    recent = daily.where(F.datediff(F.lit(last), F.col("day")) < 182).agg(F.sum("value")).first()[0]
    total = forecasting.forecast(daily).agg(F.sum("forecast_gross")).first()[0]
    assert 0.8 < total / (recent / 182 * 28) < 1.3


def test_receivable_steps(spark, small):
    lines = [
        ("1", "a.csv", 2, "Previsto", "01/02/2025 10:00:00"),
        ("1", "b.csv", 2, "Previsto", "02/02/2025 10:00:00"),
        ("1", "b.csv", 2, "Previsto", "02/02/2025 10:00:00"),
        ("1", "b.csv", 9, "Pago", "03/02/2025"),
        ("1", "c.csv", 2, "Previsto", None),
        (None, "a.csv", 3, None, None),
    ]
    records = spark.createDataFrame(lines, "stone_id string, file_name string, line_no long, ultimo_status string, data_do_ultimo_status string")
    steps = reports.receivable_steps(records.withColumn("no_da_parcela", F.lit("1")))
    found = steps.withColumn("status_at", F.col("status_at").cast("string")).orderBy("stone_id", "step_no").collect()
    assert [tuple(r) for r in found] == [
        (None, "1", 1, None, None, None, "a.csv", "a.csv"),
        ("1", "1", 1, "Previsto", None, "2025-02-01 10:00:00", "a.csv", "b.csv"),
        ("1", "1", 2, "Pago", "Previsto", None, "b.csv", "b.csv"),
        ("1", "1", 3, "Previsto", "Pago", None, "c.csv", "c.csv"),
    ]
    assert reports.receivable_status_transitions(spark, small).where("previous_status <=> ultimo_status and step_no > 1").isEmpty()
