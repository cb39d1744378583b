"""First-matching-rule classification.

Rules are ``(priority, pattern, label)`` rows.  A rule matches a text when its
regular expression is found anywhere in it (case-sensitive, unanchored).  The
winner has the lowest priority; NULL priority ranks after every number; ties go
to the smaller pattern, then the smaller label (binary order).

Two strategies produce the same answer:

* ``chain`` -- the valid rules become one expression that takes the first match,
  evaluated per row with no shuffle at all;
* ``join``  -- distinct texts are joined to the rules on ``rlike`` and the best
  match per text is kept with ``min_by``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the pieces by which texts find the rules that may match them.
GRAM = 3
RULE_RESULT = "struct<nr_prioridade: int, ds_regex: string, ds_categoria: string>"


def pattern_compiles(pattern: Column) -> Column:
    """True when the pattern is valid for the engine that runs it."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def with_validity(rules: DataFrame) -> DataFrame:
    """Add ``valid``: the pattern compiles."""
    return rules.withColumn("valid", pattern_compiles(F.col("pattern")))


def _ranking(priority: Column, pattern: Column, label: Column) -> Column:
    return F.struct(priority.isNull(), priority, pattern, label)


def ranked_rules(rules: DataFrame) -> list[tuple[int | None, str, str]]:
    """Valid rules in precedence order, fetched from the hand-kept rule table."""
    rows = with_validity(rules).where("valid and label is not null").select("priority", "pattern", "label").distinct().collect()
    return sorted(
        (tuple(r) for r in rows),
        key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1].encode(), r[2].encode()),
    )


def rule_chain(text: Column, rules: list[tuple[int | None, str, str]]) -> Column:
    """The winning rule for ``text`` as a struct, NULL when nothing matches."""
    hits = [
        F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(priority).cast("int").alias("nr_prioridade"),
                F.lit(pattern).alias("ds_regex"),
                F.lit(label).alias("ds_categoria"),
            ),
        )
        for priority, pattern, label in rules
    ]
    return F.coalesce(*hits, F.lit(None).cast(RULE_RESULT))


def match_by_join(texts: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """``(text, rule struct)`` for distinct texts by joining them to the valid rules."""
    valid = with_validity(rules).where("valid").select("priority", "pattern", "label")
    distinct = texts.select(text_col).distinct()
    matches = distinct.join(valid, F.expr(f"regexp_like({text_col}, pattern)"), "inner")
    best = matches.groupBy(text_col).agg(
        F.min_by(
            F.struct(
                F.col("priority").alias("nr_prioridade"),
                F.col("pattern").alias("ds_regex"),
                F.col("label").alias("ds_categoria"),
            ),
            _ranking(F.col("priority"), F.col("pattern"), F.col("label")),
        ).alias("rule")
    )
    return distinct.join(best, text_col, "left")


def first_matching_rule(texts: DataFrame, text_col: str, rules: DataFrame, strategy: str = "chain") -> DataFrame:
    """Add column ``rule`` (priority, pattern, label of the winner) to ``texts``."""
    if strategy == "chain":
        return texts.withColumn("rule", rule_chain(F.col(text_col), ranked_rules(rules)))
    if strategy == "join":
        return texts.join(match_by_join(texts, text_col, rules), text_col, "left")
    raise ValueError(f"unknown strategy {strategy!r}")


def needed_text(pattern: str) -> list[str] | None:
    """Pieces of text of which every match holds one, for each alternative its longest; None if unsure.

    Patterns with groups, classes, escapes or flags are left alone: they may match without any fixed text.
    """
    if re.search(r"[()\[\]\\{}]", pattern):
        return None
    fixed = [max(re.split(r"[.*+?^$]", re.sub(r".[*?]", "*", choice)), key=len) for choice in pattern.split("|")]
    return fixed if all(len(piece) >= GRAM for piece in fixed) else None


def matching_rules(texts: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """``(text, priority, pattern, label)`` for each distinct text and every valid rule that matches it.

    An index leads from pieces of ``GRAM`` characters to the rules that need them, so a text tries
    only rules of which it holds such a piece. The few rules without fixed text are tried on all texts.
    """
    spark = texts.sparkSession
    indexed, others = [], []
    for priority, pattern, label in ranked_rules(rules):
        pieces = needed_text(pattern)
        for piece in pieces or []:
            indexed.append((piece[:GRAM], piece, priority, pattern, label))
        if pieces is None:
            others.append((priority, pattern, label))
    distinct = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    index = spark.createDataFrame(indexed, "_gram string, _piece string, priority int, pattern string, label string")
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text_col) - GRAM + 1), lambda i: F.substr(F.col(text_col), i, F.lit(GRAM))))
    spread = distinct.where(F.length(text_col) >= GRAM).select(text_col, F.explode(grams).alias("_gram"))
    likely = spread.join(index, "_gram").where(F.col(text_col).contains(F.col("_piece")))
    likely = likely.select(text_col, "priority", "pattern", "label").distinct()
    tried = likely.where(F.expr(f"regexp_like(`{text_col}`, pattern)"))
    if not others:
        return tried
    hits = F.array_compact(F.array(*(F.when(F.col(text_col).rlike(p), F.struct(F.lit(n).cast("int").alias("priority"), F.lit(p).alias("pattern"), F.lit(v).alias("label"))) for n, p, v in others)))
    return tried.unionByName(distinct.select(text_col, F.inline(hits)))
