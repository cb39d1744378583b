"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sudsflow.llm.language_id import least_scores

DOCUMENTS = "doc_id long, text string, lang string"


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Groups whose ids are NULL, repeated, both, or unique."""
    texts = ["the river runs past a stone house", "seven lamps burn over the quiet ocean", "paper boats and glass trees in the wind", "clouds gather where nobody looks for them"]
    ids = [[None, None], [5, 5], [None, 3, 3, 8], [9]]
    rows = [(i, text, "en") for text, group in zip(texts, ids) for i in group]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENTS).repartition(3), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert {(r.text, r.doc_id) for r in kept.collect()} == set(zip(texts, [None, 5, 3, 9])) and kept.count() == 4


def test_texts_without_a_language_go(spark):
    """The corrupted texts are made up for the test: symbols with a few letters, and letters at random."""
    chance = random.Random(3)
    words = {"en": ["the", "river", "runs", "past", "with", "stone", "houses", "and", "lamps"], "it": ["il", "fiume", "scorre", "lungo", "della", "casa", "con", "bosco", "che"]}
    clean = [(i, " ".join(chance.choices(words[lang], k=chance.randint(20, 200))), lang) for i, lang in enumerate(["en", "it"] * 100)]
    junk = ["".join(chance.choices("0123456789#$%/|. " * 3 + "xqzj", k=600)) for _ in range(10)] + ["".join(chance.choices("bcdfghjklmnpqrstvwxz ", k=600)) for _ in range(10)]
    frame = spark.createDataFrame([*clean, *((1000 + i, t, None) for i, t in enumerate(junk)), (2000, "12 34", "en"), (2001, None, "en")], DOCUMENTS)
    kept = corpus_pipeline.known_language(spark, frame, "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, _ in clean]
    unlabelled = corpus_pipeline.known_language(spark, frame.selectExpr("doc_id", "text", "cast(null as string) as lang"), "")
    assert unlabelled.where("doc_id < 1000").count() == len(clean) and unlabelled.where("doc_id >= 2000").count() == 0


def test_least_scores_count_every_labelled_text(spark):
    """One long text of each length among 40,000 short ones, of which 500 score low; unlabelled and unrecognised texts don't count."""
    short = spark.range(40_000).selectExpr("'abc' as text", "'en' as lang", "if(id < 500, 0.3, 0.9) as score")
    long = spark.range(3, 13).selectExpr("repeat('a', int(pow(2, id)) - 1) as text", "'en' as lang", "id * 0.06 as score")
    others = long.selectExpr("text", "explode(array('it', null)) as lang", "0.01D as score")
    scored = short.union(long).union(others).withColumn("found", F.struct(F.lit("en").alias("lang"), "score"))
    assert least_scores(scored, "found")[:15] == pytest.approx([0, 0, 0.1, *(digits * 0.02 for digits in range(3, 13)), 0.24, 0.24], abs=1e-4)
