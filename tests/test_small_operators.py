"""Schema conformance, union by name, arrival rules and SQL load steps on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sudsflow.operators.schemas import conform, union_all_by_name
from sudsflow.plans.pipeline import Run
from sudsflow.session import new_work_dir
from sudsflow.sources.landing import matches_arrival_rules


def test_conform_and_union(spark):
    a = spark.createDataFrame([("1", "x", 9)], "id string, name string, extra int")
    b = spark.createDataFrame([("oops",)], "id string")
    out = conform(union_all_by_name([a, b]), "id bigint, name string, amount double")
    assert out.columns == ["id", "name", "amount"]
    assert sorted(out.collect(), key=lambda r: str(r.id)) == sorted([(1, "x", None), (None, None, None)], key=lambda r: str(r[0]))


def test_arrival_rules(spark):
    df = spark.createDataFrame([("extrato_cc_1.XLS",), ("extrato_cc_2.xls.crdownload",), ("Extrato_cc_3.xls",)], "n string")
    got = [r.n for r in df.where(matches_arrival_rules("n", startswith="extrato", contains="_cc_", endswith=".xls")).collect()]
    assert got == ["extrato_cc_1.XLS"]


def test_sql_load_step(spark):
    run = Run(spark, new_work_dir(spark, "t-run"))
    run.build("silver", "numbers", lambda: spark.range(5).withColumnRenamed("id", "n"))
    run.build_sql("gold", "evens", "SELECT n FROM numbers WHERE n % 2 = :r", {"r": 0})
    assert sorted(r.n for r in run.read("gold", "evens").collect()) == [0, 2, 4]
    assert [s[3] for s in run.steps] == ["ok", "ok"]
