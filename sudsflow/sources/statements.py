"""Card statements given as page text ``(file_name, page_no, text)``.

Lines are numbered per file across pages.  Each stripped line takes the first
kind that fits:

* holder -- contains both issuer markers (any case): sets cardholder and card,
  turns capture off;
* header -- contains 'data' and 'descri' (any case): turns capture on;
* stop   -- contains one of the stop words (case as written): turns capture off;
* other  -- a purchase when capture is on, a holder was seen and the line has a
  dd/mm/yyyy date.

No transition depends on the previous state, so the state of a line is simply
the last state-setting line before it: a running ``last(..., ignorenulls)`` over
the file's lines.  State never crosses files.  A statement is one invoice, so a
file is a bounded window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sudsflow.functions.text import strip_whitespace
from sudsflow.sources.landing import without_copies

DATE = r"\d{2}/\d{2}/\d{4}"
# Brazilian money: optional minus, 1-3 digits, dot-grouped thousands, comma and two decimals.
MONEY = r"-?\d{1,3}(?:\.\d{3})*,\d{2}"
# Issuer markers on cardholder lines and stop words that end a purchase table.
HOLDER_MARKERS = ("COOPCRED", "PLATINUM")
STOP_WORDS = ("Total", "*Valor", "Saldo")
DUE_MARKER = "venc"

RECORD_COLUMNS = (
    "arquivo",
    "portador",
    "cartao",
    "data_transacao",
    "descricao",
    "valores_extraidos",
    "linha_original",
    "dt_vencimento_fatura",
)


def statement_lines(pages: DataFrame) -> DataFrame:
    """``(file_name, page_no, line_idx, line)`` with lines stripped of white space."""
    p = without_copies(pages.select("file_name", "page_no", "text"), "file_name", "page_no")
    return p.select(
        "file_name", "page_no", F.posexplode(F.split("text", "\n", -1)).alias("line_idx", "raw")
    ).select("file_name", "page_no", "line_idx", strip_whitespace("raw").alias("line"))


def extract_purchases(
    pages: DataFrame,
    holder_markers: Sequence[str] = HOLDER_MARKERS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Purchase records of every statement file (one row per emitted line, not distinct)."""
    lines = statement_lines(pages)
    low = F.lower("line")
    is_holder = F.lit(True)
    for m in holder_markers:
        is_holder = is_holder & low.contains(m.lower())
    is_header = low.contains("data") & low.contains("descri")
    is_stop = F.lit(False)
    for w in stop_words:
        is_stop = is_stop | F.col("line").contains(w)
    kind = F.when(is_holder, "holder").when(is_header, "header").when(is_stop, "stop").otherwise("other")
    lines = lines.withColumn("kind", kind)

    card = F.regexp_extract("line", r"-\s*(\d+)", 1)
    holder = F.when(
        F.col("kind") == "holder",
        F.struct(
            strip_whitespace(F.substring_index("line", "|", 1)).alias("portador"),
            F.when(card != "", card).alias("cartao"),
        ),
    )
    capture = F.when(F.col("kind") == "header", True).when(F.col("kind").isin("holder", "stop"), False)
    running = Window.partitionBy("file_name").orderBy("page_no", "line_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("file_name").orderBy("page_no", "line_idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_date = F.regexp_extract("line", f"({DATE})", 1)
    due = F.first(
        F.when(low.contains(DUE_MARKER), F.struct(F.when(first_date != "", first_date).alias("d"))),
        ignorenulls=True,
    ).over(whole)
    lines = (
        lines.withColumn("_holder", F.last(holder, ignorenulls=True).over(running))
        .withColumn("_capture", F.last(capture, ignorenulls=True).over(running))
        .withColumn("_due", due)
    )
    emitted = lines.where(
        (F.col("kind") == "other")
        & F.coalesce(F.col("_capture"), F.lit(False))
        & F.col("_holder").isNotNull()
        & F.col("line").rlike(DATE)
    )
    amounts = F.regexp_extract_all("line", F.lit(MONEY), 0)
    date_text = F.regexp_extract("line", f"({DATE})", 1)
    description = F.aggregate(
        amounts, F.replace(F.col("line"), date_text, F.lit("")), lambda acc, a: F.replace(acc, a, F.lit(""))
    )
    return emitted.select(
        F.col("file_name").alias("arquivo"),
        F.col("_holder.portador").alias("portador"),
        F.col("_holder.cartao").alias("cartao"),
        date_text.alias("data_transacao"),
        strip_whitespace(description).alias("descricao"),
        amounts.alias("valores_extraidos"),
        F.col("line").alias("linha_original"),
        F.col("_due.d").alias("dt_vencimento_fatura"),
    )


def files_without_purchases(pages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Statement files that yielded no record (worth a warning)."""
    files = pages.select("file_name").distinct()
    return files.join(
        purchases.select(F.col("arquivo").alias("file_name")).distinct(), "file_name", "left_anti"
    ).withColumn("warning", F.lit("no records extracted"))
