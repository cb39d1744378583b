"""Scalar column expressions on small hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sudsflow.functions import (
    comma_decimal,
    comma_decimal_rejected,
    fingerprint,
    fold_accents,
    grouped_money,
    lenient_money,
    normalize_name,
    parse_dmy_date,
    parse_dmy_timestamp,
    parse_iso_timestamp,
    shortest_decimal_text,
    strict_dmy_date,
    unique_names,
)
from sudsflow.functions.text import canonical_text, search_text


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_fold_accents_and_names(spark):
    df = one_column(spark, ["Lançamento", "Nº da Parcela", "Último Status", "Descrição", None, "Ação-Rápida  x"])
    got = [r[0] for r in df.select(fold_accents("v")).collect()]
    assert got[:4] == ["Lancamento", "No da Parcela", "Ultimo Status", "Descricao"]
    assert got[4] is None
    names = [r[0] for r in df.select(normalize_name("v")).collect()]
    assert names[:4] == ["lancamento", "no_da_parcela", "ultimo_status", "descricao"]
    assert names[5] == "acao_rapida_x"


def test_search_and_canonical_text(spark):
    df = one_column(spark, ["123 DOC/TEDINTERNET Tarifa ", "Pix Recebido  João!"])
    got = df.select(search_text("v").alias("s")).select("s", canonical_text("s")).collect()
    assert got[0][0] == "123 doc/tedinternet tarifa "
    assert got[0][1] == "123 doctedinternet tarifa"
    assert got[1][1] == "pix recebido joao"


def test_unique_names(spark):
    df = spark.createDataFrame([(["a", "a", "a_2", "b", "a"],)], "v array<string>")
    assert df.select(unique_names(F.col("v"))).first()[0] == ["a", "a_2", "a_2_2", "b", "a_3"]


def test_comma_decimal_is_strict(spark):
    df = one_column(spark, ["8,00", "", None, "1.234,56", "-0,60", "abc", " 12,5 "])
    got = df.select(comma_decimal("v"), comma_decimal_rejected("v")).collect()
    assert [r[0] for r in got] == [8.0, None, None, None, -0.6, None, 12.5]
    assert [r[1] for r in got] == [False, False, False, True, False, True, False]


def test_lenient_and_grouped_money(spark):
    df = one_column(spark, ["1.234,56", "1234,56", "1234.56", "1.234", "abc", None, "0"])
    assert [r[0] for r in df.select(lenient_money("v")).collect()] == [1234.56, 1234.56, 1234.56, 1.234, None, None, 0.0]
    g = one_column(spark, ["1.200,00", "-10,00", "9,99"]).select(grouped_money("v")).collect()
    assert [float(r[0]) for r in g] == [1200.0, -10.0, 9.99]


def test_shortest_decimal_text(spark):
    df = one_column(spark, [8.0, 150.5, 0.01, 12345678.9, -0.6, 992.0, None, 1e21], "double")
    got = [r[0] for r in df.select(shortest_decimal_text("v")).collect()]
    assert got[:7] == ["8", "150.5", "0.01", "12345678.9", "-0.6", "992", None]
    assert got[7] is not None


def test_fingerprint_vectors(spark):
    rows = [
        ("2024-05-02|8|True|123 doctedinternet tarifa|992", "af886b662afb9d458ce1f588aff4bf4a"),
        ("2024-05-03|150.5|False|pix recebido joao", "2412cc5e8463ce9e177b1cbef8cfc58e"),
        ("2024-05-05|maria teste 1234 loja eletrica", "93a1bb21f1dfa71610a38718d3113453"),
    ]
    df = spark.createDataFrame(rows, "t string, md5 string")
    assert all(r[0] == r[1] for r in df.select(fingerprint(F.col("t")), "md5").collect())
    parts = spark.createDataFrame([(dt.date(2024, 5, 3), 150.5, False, "pix recebido joao", None)], "d date, a double, f boolean, t string, s double")
    got = parts.select(
        fingerprint(
            F.col("d").cast("string"),
            shortest_decimal_text("a"),
            F.when(F.col("f"), "True").otherwise("False"),
            F.col("t"),
            shortest_decimal_text("s"),
        )
    ).first()[0]
    assert got == "2412cc5e8463ce9e177b1cbef8cfc58e"


def test_dates(spark):
    df = one_column(spark, ["05/01/2024", "5/1/2024", "18/07/25", "31/02/2024", "", None, "Total"])
    strict = [r[0] for r in df.select(strict_dmy_date("v")).collect()]
    assert strict == [dt.date(2024, 1, 5), None, None, None, None, None, None]
    loose = [r[0] for r in df.select(parse_dmy_date("v")).collect()]
    assert loose[:2] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5)]
    ts = one_column(spark, ["01/05/2024 23:30:00", "01/05/2024", "32/05/2024 10:00:00"]).select(parse_dmy_timestamp("v")).collect()
    assert [r[0] for r in ts] == [dt.datetime(2024, 5, 1, 23, 30), None, None]
    iso = one_column(spark, ["2024-05-02T02:30:00Z", "junk"]).select(parse_iso_timestamp("v")).collect()
    assert [r[0] for r in iso] == [dt.datetime(2024, 5, 2, 2, 30), None]
