"""Jobs that inspect payloads, rules, references, files and statement totals, against plain-Python versions."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from sudsflow.operators.rules import matching_rules, needed_text
from sudsflow.plans import gold, inspection, raw
from sudsflow.sources.tables import ACCOUNT_SHEETS, CATEGORY_OVERRIDES, CATEGORY_RULES, read_table

RANDOM = random.Random(3)


def kind(value):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def walk(value, path=""):
    if isinstance(value, dict):
        for key, inner in value.items():
            below = f"{path}.{key}" if path else key
            yield below, kind(inner)
            yield from walk(inner, below)
    elif isinstance(value, list):
        for inner in value:
            yield f"{path}[]", kind(inner)
            yield from walk(inner, f"{path}[]")


def inventory(rows):
    found = {}
    for basename, payload, seen in rows:
        try:
            value = json.loads(payload or "")
        except ValueError:
            value = None
        for key in set(walk(value)) if isinstance(value, dict) else {("", "invalid")}:
            found.setdefault((basename, *key), []).append(seen)
    return sorted((*key, len(seen), min(seen), max(seen)) for key, seen in found.items())


def test_payload_keys_of_any_depth(spark):
    """The payloads are made up for the test; some are no JSON objects."""
    odd = ['{"a":{"b":[{"c":[[1,"x"],null]},{"c":true}]},"A":"[{\\"no\\":1}]"," a":{}}', "[1]", "{", "", None, '{"a":[]}', "7", "{}", '{"x":' * 12 + "1.5" + "}" * 12]
    rows = [("vendas", text, day) for day, text in enumerate(odd * 2)]
    got = inspection.payload_keys(spark.createDataFrame(rows, "basename string, payload string, timestampextraction int"))
    assert sorted(map(tuple, got.collect())) == inventory(rows)


def test_payload_keys_of_the_stored_records(spark, tiny):
    records = raw.pos_raw(spark, tiny).select("basename", "payload", "timestampextraction")
    assert sorted(map(tuple, inspection.payload_keys(records).collect())) == inventory(map(tuple, records.collect()))


def test_payloads_that_are_almost_json(spark):
    """The payloads are made up for the test: text after the object, a key named twice, a number that JSON lacks, half a surrogate pair."""
    odd = ['{"a":1} {"b":2}', '{"a":1,"a":2}', '{"a":NaN}', "[" * 100_000, '{"\\ud800":1,"?":2}']
    got = inspection.payload_keys(spark.createDataFrame([("vendas", text, 1) for text in odd], "basename string, payload string, timestampextraction int"))
    assert sorted(map(tuple, got.collect())) == [("vendas", "", "invalid", 4, 1, 1), ("vendas", "?", "number", 1, 1, 1)]


def test_payloads_are_read_only_once(spark):
    """Nothing is read to find out how deep the payloads go before their keys are counted."""
    unreadable = spark.range(1).select(F.lit("vendas").alias("basename"), F.raise_error(F.lit("read")).cast("string").alias("payload"), F.lit(1).alias("timestampextraction"))
    assert inspection.payload_keys(unreadable).columns == ["basename", "path", "kind", "records", "first_seen", "last_seen"]


def test_payloads_are_parsed_only_once(spark, capsys):
    records = spark.range(1).selectExpr("'vendas' as basename", "concat('{\"a\":', id, '}') as payload", "id as timestampextraction")
    inspection.payload_keys(records).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_needed_text():
    assert needed_text("tarifa") == ["tarifa"] and needed_text("energia|luz$") == ["energia", "luz"]
    assert needed_text("estorno.*pix") == ["estorno"] and needed_text("taxas?") == ["taxa"]
    assert needed_text("ab|energia") is None and needed_text("(?i)pix") is None and needed_text(r"\d+") is None and needed_text("a.b") is None


def effects(entries, rules, overrides):
    def valid(pattern):
        try:
            return bool(re.compile(pattern))
        except re.error:
            return False

    counts = {rule: [0, 0, 0] for rule in rules}
    order = sorted((r for r in counts if valid(r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1].encode(), r[2].encode()))
    for text, code in entries:
        hits = [rule for rule in order if re.search(rule[1], text)]
        for rule in hits:
            counts[rule][0] += 1
        if hits:
            counts[hits[0]][1] += 1
            counts[hits[0]][2] += overrides.get(code) not in (None, hits[0][2])
    return sorted(((*rule, valid(rule[1]), m, d, m - d, c) for rule, (m, d, c) in counts.items()), key=str)


def test_rule_effects_match_trying_every_rule(spark, small):
    got = inspection.rule_effect_audit(spark, small).collect()
    entries = [tuple(r) for df in (gold.ledger_entries_query(spark, small), gold.card_entries_query(spark, small)) for r in df.select("texto_busca", "cd_transacao").collect()]
    rules = [tuple(r) for r in read_table(spark, small, CATEGORY_RULES).select("priority", "pattern", "label").collect()]
    overrides = {r.fingerprint: r.label for r in read_table(spark, small, CATEGORY_OVERRIDES).collect()}
    assert sorted(map(tuple, got), key=str) == effects(entries, rules, overrides)


def test_thousands_of_rules(spark):
    """Words and rules are made up for the test."""
    words = ["".join(RANDOM.choices("abcdefg", k=RANDOM.randint(2, 6))) for _ in range(2000)]
    shapes = ["{0}", "{0}|{1}", "{0}.*{1}", "^{0}", "{0}?", "({0}|{1}) ", "[ab]{0}{1}"]
    rules = {(RANDOM.choice([None, 1, 2, 3]), RANDOM.choice(shapes[: 5 if i > 60 else 7]).format(*RANDOM.sample(words, 2)), f"label {i % 9}") for i in range(3000)}
    texts = [" ".join(RANDOM.choices(words, k=4)) for _ in range(150)] + ["", "ab"]
    frame = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = matching_rules(frame, "text", spark.createDataFrame(list(rules), "priority int, pattern string, label string"))
    assert Counter(map(tuple, got.collect())) == Counter((t, *rule) for t in set(texts) for rule in rules if re.search(rule[1], t))


def test_references(spark):
    facts = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (3, "b"), (None, "x")], "store int, code string")
    tables = {"sales": facts, "empty": facts.limit(0), "stores": spark.createDataFrame([(1,), (2,), (2,)], "id long"), "codes": spark.createDataFrame([("a",), ("b",), (None,)], "code string")}
    references = {"sales": {"store": ("stores", "id"), "code": ("codes", "code")}, "empty": {"store": ("stores", "id")}}
    got = {tuple(r) for r in inspection.reference_counts(tables, references).collect()}
    assert got == {("sales", "store", "stores", 5, 1, 1, 2), ("sales", "code", "codes", 5, 1, 1, 0), ("empty", "store", "stores", 0, 0, 0, 0)}


def test_references_of_the_star_schema(spark, tiny):
    got = {(r.fact, r.column_name): tuple(r)[2:] for r in inspection.check_fact_references(spark, tiny).collect()}
    assert len(got) == 15
    for fact, dimension, column, target in [(gold.gold_sales, gold.gold_customers, "nr_cpfcliente", "nr_cpfcliente"), (gold.gold_cycles, gold.gold_machines, "cd_maquina", "cd_maquina")]:
        keys = [r[0] for r in fact(spark, tiny).select(column).collect()]
        members = Counter(r[0] for r in dimension(spark, tiny).select(target).collect())
        known = [k for k in keys if k is not None]
        expected = (len(keys), len(keys) - len(known), sum(k not in members for k in known), sum(members[k] > 1 for k in known))
        assert got[fact.__name__, column][1:] == expected


SHEET = [
    ["Conta", None],
    ["Data", "Documento", "Histórico", "Dbito", "Crédito", ""],
    ["01/02/2025", "7", "a", "10,50", None, None],
    ["01/02/2025", "7", "a", "10,50", None, None],
    ["02/02/2025", "8", "b", None, "1.000,25", None],
    ["03/02/2025", "9", "c", None, "3,10", None],
    [None, " "],
]


def test_statement_totals_show_a_lost_amount(spark):
    """A made-up sheet with an entry given twice and an amount that the strict parser refuses."""
    files = {
        "lost.xls": [*SHEET, ["Total de linhas", "4"], [" TOTAL ", None, None, "21,00", "1.003,35"], ["total", None, None, "9,99", "9,99"]],
        "silent.xls": SHEET,
        "junk.xls": [*SHEET, ["total", None, None, "x"]],
    }
    rows = [(name, i, cells) for name, sheet in files.items() for i, cells in enumerate(sheet)]
    got = inspection.statement_totals(spark.createDataFrame(rows, "file_name string, row_no long, cells array<string>")).collect()
    debit, credit = Decimal("10.50"), Decimal("3.10")
    assert sorted(map(tuple, got)) == [
        ("junk.xls", None, debit, None, None, credit, None),
        ("lost.xls", Decimal("21.00"), debit, Decimal("10.50"), Decimal("1003.35"), credit, Decimal("1000.25")),
        ("silent.xls", None, debit, None, None, credit, None),
    ]


def test_refused_files(spark):
    """Every file is made up for the test."""
    header = "Stone ID;Valor Líquido"
    good3 = ["x", "Data Lançamento,Entrada,Saída", "01/02/2025,5,"]
    files = {
        "recebimentos_1.csv": [header, "1;2"],
        "recebimentos_2.csv": [header, ""],
        "recebimentos_3.csv": ["﻿  <html>", "x"],
        "recebimentos_4.csv.PART": ["<html>"],
        "recebimentos_5.txt": [header, "1;2"],
        "Recebimentos_bank3.csv": ["a,b"],
        "bank3_a.csv": good3,
        "bank3_b.csv": good3[:2],
        "other.csv": ["x"],
    }
    lines = spark.createDataFrame([(n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)], "file_name string, line_no long, line string")
    sheets = [("full.xls", i, c) for i, c in enumerate(SHEET)] + [("bare.xls", i, c) for i, c in enumerate(SHEET[:1])]
    pages = spark.createDataFrame([("card.pdf", 1, "nothing bought")], "file_name string, page_no int, text string")
    got = inspection.refused_files(spark.createDataFrame(sheets, "file_name string, row_no long, cells array<string>"), lines, pages)
    assert {tuple(r) for r in got.collect()} == {
        ("bank2", "recebimentos_2.csv", "no_records"),
        ("bank2", "recebimentos_3.csv", "html"),
        ("bank2", "recebimentos_4.csv.PART", "partial"),
        ("bank2", "recebimentos_5.txt", "no_records"),
        ("bank3", "Recebimentos_bank3.csv", "no_header"),
        ("bank3", "bank3_b.csv", "no_records"),
        (None, "other.csv", "unknown_source"),
        ("bank1", "bare.xls", "no_records"),
        ("bank1_cartao", "card.pdf", "no_records"),
    }


def test_totals_of_the_given_sheets_add_up(spark, small):
    sheets = read_table(spark, small, ACCOUNT_SHEETS)
    rows = inspection.statement_totals(sheets).collect()
    assert len(rows) == sheets.select("file_name").distinct().count()
    assert all(r.lost_debit >= 0 and r.lost_credit >= 0 for r in rows if r.stated_debit is not None)
    assert any(r.lost_credit for r in rows)
