"""Compare each document with the next one in descending order of ids, at one shuffle of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.llm.fuzzy_hash import fingerprint, likeness

COLUMNS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def with_next_half(text: str, following: str) -> str:
    """The text with its second half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(doc_id, text: str, print_: str, following: str, next_print: str) -> tuple:
    edited = with_next_half(text, following).encode()
    edited_print = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print))


def _range_bounds(documents: DataFrame, doc_id: str, parts: int) -> list:
    """Ids that cut the documents into ranges of about equal length."""
    found = documents.select(F.percentile_approx(doc_id, [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    return sorted(set(found or []))


def compare_with_next(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy that mixes in the next document.

    The next document is the one with the next smaller id; after the smallest comes the
    greatest. Ids are whole numbers; NULL ids come last, equal ids in order of their
    text. NULL texts are empty. Each id range is one run of rows in one task, and takes
    a copy of the first document of the range that follows.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(documents, doc_id, parts)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    place = F.lit(0)
    if bounds:
        place = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("doc_id"))))
    rows = rows.withColumn("place", place)

    # Greatest id of each range that has rows: it follows the last document of the range above.
    heads = sorted(rows.groupBy("place").agg(F.max("doc_id")).collect())
    greatest, above = [None] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    for i, (place, head) in enumerate(heads):
        greatest[place], above[place] = head, heads[(i + 1) % len(heads)][0]
    is_head = F.col("doc_id").eqNullSafe(F.array(*(F.lit(g).cast("long") for g in greatest))[F.col("place")])
    guests = F.when(is_head, F.array(*map(F.lit, above))[F.col("place")])
    own = F.struct(F.col("place").alias("run"), F.lit(False).alias("guest"))
    copies = F.filter(F.array(own, F.struct(guests.alias("run"), F.lit(True).alias("guest"))), lambda copy: copy["run"].isNotNull())
    dealt = rows.withColumn("copy", F.explode(copies)).select("copy.run", "copy.guest", "doc_id", "text")
    ordered = dealt.repartition(parts, "run").sortWithinPartitions("run", "guest", F.desc_nulls_last("doc_id"), "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous, run_closed = None, None
        for batch in batches:
            found = []
            for run, guest, identifier, value in zip(batch["run"], batch["guest"], batch["doc_id"].astype(object), batch["text"]):
                if guest and run_closed == run:
                    continue
                own_print = fingerprint(value.encode())
                if previous:
                    found.append(_compared(*previous, value, own_print))
                previous = None if guest else (identifier, value, own_print)
                run_closed = run if guest else None
            yield pd.DataFrame(found, columns=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))]).astype({"doc_id": "Int64"})

    return ordered.mapInPandas(compare, f"doc_id long, {COLUMNS}")
