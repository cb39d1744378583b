"""Accents, e-mail links, customer history, payouts and cycle costs on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from sudsflow.functions.text import fold_accents, normalize_name
from sudsflow.plans import reports
from sudsflow.plans.customers import change_history


def test_letters_beyond_the_first_blocks_are_folded(spark):
    frame = spark.createDataFrame([("ẽạ № ﬁm ¼ Ĳ ã",), ("",), (None,)], "v string")
    assert [r[0] for r in frame.select(fold_accents("v")).collect()] == ["ea No fim 1⁄4 IJ a", "", None]
    assert frame.select(normalize_name("v")).first()[0] == "ea_no_fim_14_ij_a"


def test_states_of_one_moment_keep_their_order(spark):
    """A customer made up for the test has names A, B and A again at the same time."""
    day = dt.datetime(2025, 1, 1)
    rows = [(fetch, day, json.dumps({"id": 1, "nome": name})) for fetch, name in ((1, "A"), (2, "B"), (3, "A"))]
    frame = spark.createDataFrame(rows, "fetch_id long, extracted_at timestamp_ntz, payload string")
    assert [(r.nome, r.is_current) for r in change_history(frame).collect()] == [("A", True)]


def test_payouts_are_compared_by_day(spark):
    paid = [
        ("1", "1", "Pago", "05/01/2025 10:00:00", "1.000,10", "a", 1),
        ("1", "1", "Previsto", "06/01/2025 10:00:00", "7,00", "a", 0),
        ("2", "1", "Pago", "05/01/2025 11:00:00", "0,20", "a", 1),
        ("3", "1", "Previsto", "05/01/2025 11:00:00", "5,00", "a", 1),
        ("4", "1", "Pago", "no date", "5,00", "a", 1),
    ]
    records = spark.createDataFrame(paid, "stone_id string, no_da_parcela string, ultimo_status string, data_do_ultimo_status string, valor_liquido string, last_file string, last_line long")
    label = reports.CARD_DEPOSIT_LABEL
    days = [dt.date(2025, 1, d) for d in (4, 5, 7)]
    ledger = spark.createDataFrame([(label, days[0], Decimal("3.00")), (label, days[1], Decimal("1000.00")), (label, days[2], Decimal("-1.00")), ("x", days[2], Decimal("9.00"))], "category string, dt_transacao date, vl_liquido decimal(18,2)")
    got = reports.payout_reconciliation(records, ledger).orderBy("day").collect()
    assert [tuple(map(str, r)) for r in got] == [("2025-01-04", "0.00", "3.00", "-3.00"), ("2025-01-05", "1000.30", "1000.00", "-2.70"), ("2025-01-07", "0.00", "-1.00", "-1.70")]


def test_cost_of_a_cycle(spark):
    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    ledger = spark.createDataFrame([("Água", march, Decimal("-10.00")), ("Água", march, Decimal("1.00")), ("Café", march, Decimal("-5.00"))], "category string, dt_transacao date, vl_liquido decimal(18,2)")
    cards = spark.createDataFrame([("Água", april, 2.5), ("Água", None, 2.5), ("Água", april, None)], "category string, dt_fatura date, vl_transacao double")
    taxonomy = spark.createDataFrame([("Água", True), ("Água", True), ("Água", False), ("Café", None)], "descricao string, fl_custociclo boolean")
    cycles = spark.createDataFrame([("SUCESSO", dt.datetime(2025, 3, 31, 23)), ("SUCESSO", dt.datetime(2025, 3, 1)), ("FALHA", dt.datetime(2025, 3, 1))], "status string, data timestamp_ntz")
    got = sorted(map(tuple, reports.monthly_cycle_costs(ledger, cards, taxonomy, cycles).collect()))
    assert got == [(dt.date(2025, 3, 1), "Água", 2, Decimal("9.00"), 2, 4.5), (dt.date(2025, 4, 1), "Água", 2, Decimal("2.50"), 0, None)]


def test_both_reports_run_on_landed_tables(spark, tiny):
    days = reports.payout_reconciliation_query(spark, tiny).collect()
    last = max(days, key=lambda r: r.day)
    assert last.open_balance == sum(r.paid - r.deposited for r in days)
    assert reports.monthly_cycle_costs_query(spark, tiny).columns == ["month", "descricao", "entries", "cost", "cycles", "cost_per_cycle"]
