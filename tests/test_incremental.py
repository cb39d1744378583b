"""A second run with planned windows, and a ledger that renews only touched months, on made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from sudsflow.plans import gold, silver
from sudsflow.plans.incremental import Landed, MonthlyLedger, planned_windows, run_planned_load
from sudsflow.plans.raw import BANK1_COLUMNS, RawLayer, file_batch, ingest
from sudsflow.session import new_work_dir

HEADER = ["Data", "Documento", "Histórico", "Débito", "Crédito", "Saldo", "Descrição"]
RECEIVABLE = "Stone ID;Data de Vencimento;Último Status"
BANK3 = "Data Lançamento,Título,Entrada,Saída"


def landed(spark, sales, sheets, lines, pages):
    snapshot = "fetch_id long, extracted_at timestamp_ntz, payload string"
    day = dt.datetime(2025, 1, 1)
    sold = [(1, 1, i, day, json.dumps({"idVenda": i, "data": f"{date}T10:00:00Z"})) for i, date in enumerate(sales)]
    return Landed(
        spark.createDataFrame(sold, "fetch_id long, page_no int, item_no int, extracted_at timestamp_ntz, payload string"),
        spark.createDataFrame([(1, day, '{"id":1}')], snapshot),
        spark.createDataFrame([(1, day, '{"id":1}', "maquinas")], f"{snapshot}, entity string"),
        spark.createDataFrame([(name, i, cells) for name, rows in sheets.items() for i, cells in enumerate([HEADER, *rows])], "file_name string, row_no long, cells array<string>"),
        spark.createDataFrame([(name, i, line) for name, rows in lines.items() for i, line in enumerate(rows)], "file_name string, line_no long, line string"),
        spark.createDataFrame([("c.pdf", 1, text) for text in pages], "file_name string, page_no int, text string"),
    )


def entry(date, amount):
    return [date, "1", "tarifa", amount, None, "5,00", "x"]


CARD = "A | COOPCRED PLATINUM - 1\nData Descrição\n{} loja 5,00"


def test_a_second_run_takes_planned_windows_only(spark):
    first = landed(
        spark,
        ["2025-03-01", "2025-05-01"],
        {"a.xls": [entry("01/05/2025", "1,00"), entry("02/05/2025", "2,00")]},
        {"recebimentos_1.csv": [RECEIVABLE, "1;01/05/2025;Previsto"], "bank3_1.csv": [BANK3, "01/05/2025,a,5,"]},
        [CARD.format("01/05/2025")],
    )
    later = landed(
        spark,
        ["2025-03-01", "2025-05-01", "2025-05-02", "2025-04-01", "no date"],
        {"a.xls": [entry("02/05/2025", "2,00"), entry("03/05/2025", "3,00"), entry("01/04/2025", "4,00"), entry("x", "4,00")]},
        {"recebimentos_1.csv": [RECEIVABLE, "1;01/05/2025;Previsto", "2;05/03/2025;Pago", "3;01/01/2025;Pago"], "bank3_1.csv": [BANK3, "01/01/2020,a,5,", "01/05/2025,a,5,"]},
        [CARD.format("01/01/2020")],
    )
    layer = RawLayer(spark, new_work_dir(spark, "test"))
    for name, batch in first.batches().items():
        ingest(layer, name, batch)
    plan = planned_windows(layer, later.batches(), dt.datetime(2025, 6, 1))
    report = {r.feed: tuple(r)[1:] for r in run_planned_load(layer, later, plan=plan).collect()}
    assert report == {
        "vendas": ("incremental", 2, 1, 2),
        "clientes": ("incremental", 1, 0, 0),
        "lavanderias": ("incremental", 0, 0, 0),
        "maquinas": ("incremental", 1, 0, 0),
        "bank1": ("incremental", 2, 1, 2),
        "bank2": ("incremental", 1, 1, 1),
        "bank3": ("incremental", 1, 1, 0),
        "bank1_cartao": ("incremental", 1, 1, 0),
    }
    assert all(r.inserted == 0 for r in run_planned_load(layer, later, plan=plan).collect())


def test_one_empty_table_makes_a_run_whole(spark):
    offered = landed(spark, ["2024-05-01"], {"a.xls": [entry("01/05/2024", "1,00")]}, {"x.csv": ["x"]}, ["nothing"])
    layer = RawLayer(spark, new_work_dir(spark, "test"))
    report = {r.feed: tuple(r)[1:] for r in run_planned_load(layer, offered).collect()}
    assert report["vendas"] == ("foundation", 0, 1, 0) and report["bank1"] == ("foundation", 0, 1, 0) and report["bank2"] == ("foundation", 0, 0, 0)


def test_new_rows_renew_only_their_months(spark):
    rules = spark.createDataFrame([(1, "tarifa", "Tarifa")], "priority int, pattern string, label string")
    overrides = spark.createDataFrame([], "fingerprint string, label string")
    taxonomy = spark.createDataFrame([(4, "Tarifa"), (5, "Tarifa")], "cd_descricao int, descricao string")
    root = new_work_dir(spark, "test")
    ledger = MonthlyLedger(RawLayer(spark, f"{root}/raw"), f"{root}/fact", rules, overrides, taxonomy)

    def batches(entries, lines):
        offered = landed(spark, ["2025-01-01"], {"a.xls": entries}, {"bank3_1.csv": [BANK3, *lines]}, ["x"])
        return {name: file_batch(name, offered.sheets, offered.lines, offered.pages) for name in ("bank1", "bank3")}

    def files():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root.removeprefix('file:')}/fact/month=*/renewal=*/*.parquet")}

    old = [entry("01/05/2025", "1,00"), entry("02/06/2025", "2,00")]
    assert ledger.load(batches(old, [])) == [dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
    before = files()
    new = [*old, entry("09/06/2025", "3,00"), entry("07/07/2025", "unreadable")]
    renewed = ledger.load(batches(new, ["03/06/2025,a,5,"]))
    assert renewed == [dt.date(2025, 6, 1), dt.date(2025, 7, 1)]
    after = files()
    assert all(after.get(path) == changed for path, changed in before.items())
    assert {path.split("month=")[1][:7] for path in after.keys() - before.keys()} == {"2025-06"}

    records = spark.createDataFrame([dict(zip(BANK1_COLUMNS, e)) for e in new], ", ".join(f"{c} string" for c in BANK1_COLUMNS))
    bank3 = spark.createDataFrame([(dt.date(2025, 6, 3), None, "a", None, 5.0, None, None)], "data_lancamento date, data_contabil date, titulo string, descricao string, entrada double, saida double, saldo_do_dia double")
    silvers = silver.bank1(records), silver.bank3(bank3)
    whole = gold.ledger_fact(gold.categorise(gold.ledger_entries(*silvers), rules, overrides, "ledger"), taxonomy, gold.banks(*silvers))
    got = ledger.read(renewed).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(map(tuple, whole.collect()), key=str) and len(got) == 7
    assert {r.dt_transacao.month: r.fl_rebuilt for r in got} == {5: False, 6: True}
    assert ledger.load(batches(new, ["03/06/2025,a,5,"])) == []
    assert not any(r.fl_rebuilt for r in ledger.read([]).collect())
