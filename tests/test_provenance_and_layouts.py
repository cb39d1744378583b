"""Places of ledger entries, and receivables stored through a change of layout, on made-up files."""

from __future__ import annotations

from sudsflow.plans import gold, raw, silver
from sudsflow.plans.layouts import SHARED_COLUMNS, LayeredReceivables
from sudsflow.plans.provenance import ledger_provenance, placed_entries
from sudsflow.session import new_work_dir

from .conftest import rows_of

HEADER = ["Data", "Documento", "Histórico", "Débito", "Crédito", "Saldo", "Descrição"]
NEW_HEADER = "Stone ID;Valor Bruto;Desconto de Antecipação;Desconto Unificado;Último Status"
OLD_HEADER = "Último Status;Stone ID;Valor Bruto"
LINES = "file_name string, line_no long, line string"


def fee(amount, date="01/05/2025"):
    return [date, "1", "tarifa", amount, None, "5,00", "x"]


def lines_of(spark, files):
    return spark.createDataFrame([(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)], LINES)


def test_every_row_of_an_entry_is_listed(spark):
    files = {
        "a.xls": [fee("1,00"), fee("1,00"), fee("2,00"), fee("unreadable"), fee("3,00", "no date"), fee(None)],
        "b.xls": [fee("1,00")],
    }
    cells = [(name, i, row) for name, rows in files.items() for i, row in enumerate([HEADER, *rows])]
    sheets = spark.createDataFrame([*cells, cells[1]], "file_name string, row_no long, cells array<string>")
    statement = ["Data Lançamento,Título,Entrada,Saída", "01/05/2025,a,5,0", "01/05/2025,a,5,0", "01/05/2025,b,,"]
    lines = lines_of(spark, {"bank3_1.csv": statement, "bank3_2.csv": statement[:2]})
    got = ledger_provenance(placed_entries(sheets, lines))
    assert rows_of(got.drop("cd_transacao")) == [
        ("bank1", "a.xls", 1, 2, 2),
        ("bank1", "a.xls", 2, 2, 2),
        ("bank1", "a.xls", 3, 1, 1),
        ("bank1", "b.xls", 1, 1, 2),
        ("bank3", "bank3_1.csv", 2, 2, 2),
        ("bank3", "bank3_1.csv", 3, 2, 2),
        ("bank3", "bank3_2.csv", 2, 1, 2),
    ]
    ledger = gold.ledger_entries(silver.bank1(raw.bank1_records(sheets)), silver.bank3(raw.bank3_records(lines)))
    assert rows_of(got.select("ds_banco", "cd_transacao").distinct()) == rows_of(ledger.select("ds_banco", "cd_transacao").distinct())


def test_new_records_replace_their_old_form(spark):
    table = LayeredReceivables(spark, new_work_dir(spark, "test"))
    old = lines_of(spark, {"recebimentos_1.csv": [OLD_HEADER, "Pago;1;5,00", "Pago;1;5,00", "Pago;2;5,00", "Pago;3;", "Pago;4;5,00"]})
    new = lines_of(spark, {"recebimentos_2.csv": [NEW_HEADER, "1;5,00;0,00;0,00;Pago", "1;5,00;0,10;0,00;Pago", "2;5,01;0,00;0,00;Pago", "3;;;;Pago"]})
    assert table.load(old) == 4
    columns = ["stone_id", "valor_bruto", "desconto_de_antecipacao", "layout"]
    before = [("1", "5,00", None, "old"), ("2", "5,00", None, "old"), ("3", None, None, "old"), ("4", "5,00", None, "old")]
    assert rows_of(table.read().select(*columns)) == before
    stored = spark.read.parquet(f"{table.path}/layout=old")
    assert set(SHARED_COLUMNS) <= set(stored.columns) and "desconto_unificado" not in stored.columns

    assert table.load(new) == 4
    after = [("1", "5,00", "0,00", "new"), ("1", "5,00", "0,10", "new"), ("2", "5,00", None, "old"), ("2", "5,01", "0,00", "new"), ("3", None, None, "new"), ("4", "5,00", None, "old")]
    assert rows_of(table.read().select(*columns)) == after
    assert table.load(old) == table.load(new) == table.load(old.unionByName(new)) == 0
    assert rows_of(table.read().select(*columns)) == after


def test_files_of_both_layouts_may_come_together_or_not_at_all(spark):
    table = LayeredReceivables(spark, new_work_dir(spark, "test"))
    assert table.load(lines_of(spark, {"other.csv": ["x"]})) == 0 and table.read().count() == 0
    both = {"recebimentos_1.csv": [NEW_HEADER, "1;5,00;0,00;0,00;Pago"], "recebimentos_2.csv": [OLD_HEADER, "Pago;1;5,00", "Pago;2;5,00"]}
    assert table.load(lines_of(spark, both)) == 3
    assert rows_of(table.read().select("stone_id", "layout")) == [("1", "new"), ("2", "old")]
