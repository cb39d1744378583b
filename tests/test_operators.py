"""Generic operators against brute-force answers on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from sudsflow.operators.graph import connected_components, star_edges
from sudsflow.sources.landing import split_csv
from sudsflow.operators.history import merge_history, versions
from sudsflow.operators.keys import ordered_key
from sudsflow.operators.raw_store import RawTable
from sudsflow.operators.rules import first_matching_rule
from sudsflow.operators.versions import earliest_per_key, latest_per_key, nulls_greatest
from sudsflow.operators.windows import date_windows, timestamp_windows
from sudsflow.plans import gold
from sudsflow.plans.rules import REVIEW_LABEL
from sudsflow.session import new_work_dir


def test_idempotent_append(spark):
    table = RawTable(spark, new_work_dir(spark, "t-raw"), key=("hashid",))
    first = spark.createDataFrame([("a", 1), ("a", 0), ("b", 2)], "hashid string, pos int")
    assert table.append(first, first_by=["pos"]).inserted.count() == 2
    assert {r.hashid: r.pos for r in table.read().collect()} == {"a": 0, "b": 2}
    second = spark.createDataFrame([("b", 9), ("c", 3)], "hashid string, pos int")
    assert table.append(second, first_by=["pos"]).inserted.count() == 1
    assert table.append(second, first_by=["pos"]).inserted.count() == 0
    assert table.read().count() == 3


def test_versioned_table_keeps_newest(spark):
    table = RawTable(spark, new_work_dir(spark, "t-ver"), key=("k",), version=("f", "n"))
    table.append(spark.createDataFrame([("x", "a.csv", 2, "old"), ("y", "a.csv", 3, "y1")], "k string, f string, n long, v string"))
    table.append(spark.createDataFrame([("x", "b.csv", 1, "new"), ("y", "a.csv", 3, "y1")], "k string, f string, n long, v string"))
    replay = table.append(spark.createDataFrame([("x", "b.csv", 1, "new")], "k string, f string, n long, v string"))
    assert replay.inserted.count() == 0
    assert {r.k: r.v for r in table.read().collect()} == {"x": "new", "y": "y1"}


def test_version_picks_with_nulls(spark):
    rows = [(1, None, 5), (1, dt.date(2024, 5, 2), 9), (2, dt.date(2024, 1, 1), 1), (2, dt.date(2024, 3, 1), 0), (None, None, 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "id int, last date, ts int")
    newest = {r.id: (r.last, r.ts) for r in latest_per_key(df, ["id"], [*nulls_greatest("last"), F.col("ts")]).collect()}
    assert newest == {1: (None, 5), 2: (dt.date(2024, 3, 1), 0), None: (None, 2)}
    oldest = {r.id: r.ts for r in earliest_per_key(df, ["id"], ["ts"]).collect()}
    assert oldest == {1: 5, 2: 0, None: 1}


def test_ordered_key_is_dense_and_ordered(spark):
    names = [f"n{random.Random(7).randint(0, 10**6) + i:07d}" for i in range(500)] + [None]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    keyed = ordered_key(df, [F.col("name").asc_nulls_last()], "k").collect()
    got = [r.name for r in sorted(keyed, key=lambda r: r.k)]
    assert [r.k for r in sorted(keyed, key=lambda r: r.k)] == list(range(1, 502))
    assert got == sorted(n for n in names if n is not None) + [None]


RULES = [(1, "estorno.*pix", "Estorno ciclos PIX"), (2, "pix", "Receita"), (None, "a", "Z"), (2, "pix", "Aaa"), (3, "loja[", "Bad")]


def test_rule_strategies_agree(spark):
    rules = spark.createDataFrame(RULES, "priority int, pattern string, label string")
    texts = spark.createDataFrame([("pix recebido joao",), ("estorno de pix",), ("casa",), ("xyz",), (None,)], "t string")
    chain = {r.t: r.rule for r in first_matching_rule(texts, "t", rules, "chain").collect()}
    join = {r.t: r.rule for r in first_matching_rule(texts, "t", rules, "join").collect()}
    assert chain == join
    assert chain["pix recebido joao"].ds_categoria == "Aaa"  # equal priority and pattern: smaller label
    assert chain["estorno de pix"].ds_categoria == "Estorno ciclos PIX"
    assert chain["casa"].ds_categoria == "Z"  # NULL priority ranks last but still matches
    assert chain["xyz"] is None and chain[None] is None


def test_ledger_category_cases(spark):
    rules = spark.createDataFrame([(1, "estorno.*pix", "Estorno ciclos PIX"), (2, "pix", "Receita")], "priority int, pattern string, label string")
    cases = [
        ("pix recebido joao", 150.5, None, "Receita"),
        ("estorno de pix", 79.99, None, "Estorno ciclos PIX"),
        ("estorno de pix", 80.0, None, REVIEW_LABEL),
        ("estorno de pix", 80.0, "Aluguel", "Aluguel"),
        ("outro", 80.0, "Estorno ciclos PIX", REVIEW_LABEL),
        ("deb cartao loja", 0.01, "Aluguel", "Ciclo Interno Lavanderia"),
        ("outro", 5.0, None, REVIEW_LABEL),
    ]
    entries = spark.createDataFrame(
        [(f"fp{i}", t, a, True, "x", None) for i, (t, a, _, _) in enumerate(cases)]
        + [("fee", "123 doc/tedinternet tarifa", 8.0, True, "doc/tedinternet", None)],
        "cd_transacao string, texto_busca string, vl_transacao double, fl_debito boolean, ds_historico string, ds_descricao_origem string",
    )
    overrides = spark.createDataFrame([(f"fp{i}", o) for i, (_, _, o, _) in enumerate(cases) if o], "fingerprint string, label string")
    got = {r.cd_transacao: r.category for r in gold.categorise(entries, rules, overrides, "ledger").collect()}
    assert got == {**{f"fp{i}": want for i, (_, _, _, want) in enumerate(cases)}, "fee": "Tarifa DOC/TED"}


def test_windows(spark):
    ranges = spark.createDataFrame(
        [("bank1", dt.date(2023, 12, 14), dt.date(2025, 12, 31)), ("empty", dt.date(2025, 1, 2), dt.date(2025, 1, 1))],
        "source string, start date, end date",
    )
    w = sorted(date_windows(ranges).collect(), key=lambda r: (r.source, r.window_no))
    assert len(w) == 5 and all(r.source == "bank1" for r in w)
    assert w[0].window_end == dt.datetime(2024, 5, 11) and w[-1].window_start == dt.datetime(2025, 8, 5)
    assert w[-1].window_end == dt.datetime(2025, 12, 31)
    ts = spark.createDataFrame(
        [("api", dt.datetime(2024, 4, 1), dt.datetime(2025, 12, 31, 23, 59, 59))], "source string, start timestamp_ntz, end timestamp_ntz"
    )
    t = sorted(timestamp_windows(ts).collect(), key=lambda r: r.window_no)
    assert len(t) == 8
    assert t[0].window_end == dt.datetime(2024, 6, 29, 23, 59, 59, 999999)
    assert t[1].window_start == dt.datetime(2024, 6, 29, 0, 0, 1)


def _brute_components(n_nodes, memberships):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for node, value in memberships:
        by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for a in nodes[1:]:
            parent[find(a)] = find(nodes[0])
    groups = {}
    for i in range(n_nodes):
        groups.setdefault(find(i), []).append(i)
    return {i: min(groups[find(i)]) for i in range(n_nodes)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    n = 300
    memberships = [(rnd.randrange(n), f"v{rnd.randrange(220)}") for _ in range(260)]
    # a long chain and one value shared by many nodes
    memberships += [(i, f"chain{i}") for i in range(100, 140)] + [(i + 1, f"chain{i}") for i in range(100, 140)]
    memberships += [(i, "hot") for i in range(200, 260)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    mem = spark.createDataFrame(memberships, "node long, value string")
    got = {r.node: r.component for r in connected_components(nodes, star_edges(mem)).collect()}
    assert got == _brute_components(n, memberships)


def test_history_versions_and_merge(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    snaps = spark.createDataFrame(
        [(1, t[0], "a"), (1, t[1], "a"), (1, t[2], "b"), (1, t[3], "a"), (2, t[0], None), (2, t[1], None)],
        "id int, ts timestamp_ntz, name string",
    )
    hist = versions(snaps, "id", "ts", ["name"])
    got = sorted((r.id, r.valid_from, r.valid_to, r.is_current, r.name) for r in hist.collect())
    assert got == [
        (1, t[0], t[2], False, "a"),
        (1, t[2], t[3], False, "b"),
        (1, t[3], None, True, "a"),
        (2, t[0], None, True, None),
    ]
    new = spark.createDataFrame([(2, t[4], "z")], "id int, ts timestamp_ntz, name string")
    merged = sorted((r.id, r.valid_from, r.valid_to, r.name) for r in merge_history(hist, new, "id", "ts", ["name"]).collect())
    assert (2, t[0], t[4], None) in merged and (2, t[4], None, "z") in merged and len(merged) == 5


def test_components_of_a_long_chain(spark):
    """The smallest id sits at one end of a chain whose other ids rise towards it."""
    chain = [1, *range(500, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    nodes = spark.range(1, 502).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**dict.fromkeys(chain, 1), 501: 501}


def test_thousands_of_rules_in_order(spark):
    """Patterns are judged by the engine that runs them."""
    rules = [(i, f"word{i}x", f"label{i}") for i in range(3000)] + [(5000, r"^\p{L}+$", "letters"), (1, "(?P<n>pix)", "other engine"), (2, "(", "broken")]
    frame = spark.createDataFrame(rules, "priority int, pattern string, label string")
    texts = spark.createDataFrame([("word2999x word7x",), ("caf\u00e9",), ("pix 1",)], "t string")
    found = {r.t: r.rule and r.rule.ds_categoria for r in first_matching_rule(texts, "t", frame).collect()}
    assert found == {"word2999x word7x": "label7", "caf\u00e9": "letters", "pix 1": None}


def test_csv_line_with_an_empty_first_cell(spark):
    lines = spark.createDataFrame([(",a,b",), ('"x ""y"", z",,',), ("",)], "line string")
    assert [r.c for r in lines.select(split_csv(F.col("line")).alias("c")).collect()] == [["", "a", "b"], ['x "y", z', "", ""], [""]]
