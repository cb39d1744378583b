"""Landed files on disk: folder scans, grids, routing, and caller-supplied decoders.

* :func:`read_text_files` reads every file of a folder whole and numbers its
  lines, giving the ``(file_name, line_no, line)`` shape all text parsers use.
  A landed export is read by one task; exports are bounded by their export
  window, and files are spread over the cluster.
* :func:`read_grid_files` turns delimited files into cell grids
  ``(file_name, row_no, cells)``, choosing each file's delimiter from its
  first lines and skipping blank lines.
* :func:`decode_binary_files` applies a decoder supplied by the caller (a
  spreadsheet or PDF library) to ``binaryFile`` rows inside ``mapInPandas``,
  producing grids or page text for the same parsers.
* :func:`scan_landed` routes each file to a feed with a caller-supplied
  ``Column -> Column`` function and applies that feed's parser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsflow.sources import landing


def read_text_files(spark: SparkSession, path: str, glob: str = "*", recursive: bool = False) -> DataFrame:
    """``(file_name, line_no, line)`` for every file under ``path`` matching ``glob``."""
    reader = spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    parts = F.split("text", "\n", -1)
    # a final newline ends the last line; it does not start an empty one
    lines = F.when(F.col("text").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("file_name", F.posexplode(lines).alias("i", "line")).select(
        "file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line"
    )


def lines_to_grids(lines: DataFrame) -> DataFrame:
    """Delimited lines -> ``(file_name, row_no, cells)`` with each file's detected delimiter.

    Blank lines are skipped and rows are numbered from 0 over the remaining
    lines; comma files honour double-quote quoting.
    """
    delims = landing.detect_delimiters(lines)
    text = landing.landed_lines(lines).where(F.trim("text") != "").join(delims, "file_name")
    cells = (
        F.when(F.col("delimiter") == ",", landing.split_csv(F.col("text")))
        .when(F.col("delimiter") == "\t", F.split("text", "\t", -1))
        .when(F.col("delimiter") == "|", F.split("text", r"\|", -1))
        .otherwise(F.split("text", ";", -1))
    )
    blank_to_null = F.transform(cells, lambda c: F.when(c != "", c))
    numbered = text.select("file_name", "line_no", blank_to_null.alias("cells"))
    from pyspark.sql import Window

    row = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) - 1
    return numbered.select("file_name", row.cast("bigint").alias("row_no"), "cells")


def read_grid_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    return lines_to_grids(read_text_files(spark, path, glob))


def decode_binary_files(
    spark: SparkSession,
    path: str,
    decoder: Callable[[str, bytes], pd.DataFrame],
    schema: str,
    glob: str = "*",
) -> DataFrame:
    """Decode each file with ``decoder(file_name, content) -> pandas rows of schema``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select(
        F.col("_metadata.file_name").alias("file_name"), "content"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                out = decoder(name, bytes(content))
                if out is not None and len(out):
                    yield out

    return files.mapInPandas(run, schema)


def default_parsers() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Parsers of the text feeds, by source name."""
    return {
        "bank3": lambda lines: landing.bank3_parse(lines)[0].drop("line_no").distinct(),
        "bank2": lambda lines: landing.distinct_receivables(landing.receivable_records(lines)),
    }


def scan_landed(
    lines: DataFrame,
    identify: Callable[[Column], Column] = landing.route_source,
    parsers: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Route landed files to feeds and parse each feed; files routed to NULL are skipped.

    Partial downloads are left out before routing.
    """
    parsers = parsers if parsers is not None else default_parsers()
    routed = lines.where(~landing.is_partial("file_name")).withColumn("_source", identify(F.col("file_name")))
    return {source: parse(routed.where(F.col("_source") == source).drop("_source")) for source, parse in parsers.items()}
