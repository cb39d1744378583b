"""Files landed as text lines ``(file_name, line_no, line)``: routing, admission,
delimiter detection and CSV splitting for the bank 3 and receivable exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sudsflow.functions.dates import strict_dmy_date
from sudsflow.functions.numbers import lenient_money
from sudsflow.functions.text import normalize_name, strip_whitespace

BOM = "﻿"
PARTIAL_SUFFIXES = (".crdownload", ".part", ".tmp")

# One CSV field after its comma: a quoted field ("" escapes a quote) or plain text.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Header text that marks the start of a bank 3 statement table.
BANK3_HEADER_MARKER = "Data Lançamento"
BANK3_COLUMNS = (
    "data_lancamento",
    "data_contabil",
    "titulo",
    "descricao",
    "entrada",
    "saida",
    "saldo_do_dia",
)
RECEIVABLE_COLUMNS = (
    "documento",
    "stonecode",
    "categoria",
    "data_da_venda",
    "data_de_vencimento",
    "data_de_vencimento_original",
    "bandeira",
    "produto",
    "stone_id",
    "qtd_de_parcelas",
    "no_da_parcela",
    "valor_bruto",
    "valor_liquido",
    "desconto_de_mdr",
    "desconto_de_antecipacao",
    "desconto_unificado",
    "ultimo_status",
    "data_do_ultimo_status",
)


def clean_line(line: Column | str) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def landed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the text cleaned.

    Copies of a (file_name, line_no) line are identical, and every parser
    reduces to distinct records, so copies are not removed here (that would
    cost a full shuffle of the lines); order-sensitive jobs drop them inside
    their per-file window.
    """
    return lines.select("file_name", "line_no", "line").withColumn("text", clean_line("line"))


def without_copies(df: DataFrame, file_col: str, order_col: str) -> DataFrame:
    """Drop repeated (file, position) rows inside a per-file window (no extra shuffle)."""
    from pyspark.sql import Window

    prev = F.lag(order_col).over(Window.partitionBy(file_col).orderBy(order_col))
    marked = df.withColumn("_prev_pos", prev)
    return marked.where(F.col("_prev_pos").isNull() | (F.col("_prev_pos") != F.col(order_col))).drop("_prev_pos")


def route_source(file_name: Column | str) -> Column:
    """Feed of a landed file by its name; NULL when no feed claims it."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (
        F.when(name.contains("bank3"), F.lit("bank3"))
        .when(name.contains("bank1") | name.contains("contacorrente"), F.lit("bank1"))
        .when(name.contains("bank2") | name.contains("recebimentos"), F.lit("bank2"))
    )


def is_partial(file_name: Column | str) -> Column:
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    cond = F.lit(False)
    for suffix in PARTIAL_SUFFIXES:
        cond = cond | name.endswith(suffix)
    return cond


def matches_arrival_rules(
    file_name: Column | str,
    startswith: str | None = None,
    contains: str | None = None,
    endswith: str | None = None,
) -> Column:
    """A finished download matching every given rule.

    Prefix and infix are case-sensitive, the suffix ignores case; partial
    downloads (.crdownload, .part, .tmp) never match.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    cond = ~is_partial(name)
    if startswith:
        cond = cond & name.startswith(startswith)
    if contains:
        cond = cond & name.contains(contains)
    if endswith:
        cond = cond & F.lower(name).endswith(endswith.lower())
    return cond


def admission_status(files: DataFrame) -> DataFrame:
    """Classify a download listing: partial, empty, html, not_csv or accepted."""
    name = F.lower("file_name")
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    status = (
        F.when(is_partial("file_name"), "partial")
        .when((F.col("size_bytes") == 0) | (F.col("head") == ""), "empty")
        .when(strip_whitespace(F.col("head")).startswith("<") | (ctype == "text/html"), "html")
        .when(~ctype.contains("csv") & ~name.endswith(".csv"), "not_csv")
        .otherwise("accepted")
    )
    return files.select("file_name", status.alias("status"))


def split_csv(text: Column) -> Column:
    """Comma-separated fields with double-quote quoting; quotes removed, '""' unescaped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike('^"[\\s\\S]*"$'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def _cell(c: Column) -> Column:
    """Trim, strip stray quotes, '' -> NULL."""
    s = F.regexp_replace(strip_whitespace(c), '^"+|"+$', "")
    s = strip_whitespace(s)
    return F.when(s != "", s)


def detect_delimiters(lines: DataFrame, candidates: tuple[str, ...] = (";", ",", "\t", "|")) -> DataFrame:
    """Most consistent delimiter per file over its first five non-empty lines.

    For each candidate the occurrence count of every line is taken; among lines
    containing it the most frequent count wins and its frequency is the score.
    Highest positive score wins, ties in candidate order; ';' when none occurs.
    """
    from pyspark.sql import Window

    texts = without_copies(landed_lines(lines), "file_name", "line_no").where(strip_whitespace("text") != "")
    first = Window.partitionBy("file_name").orderBy("line_no")
    head = texts.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= 5)
    cand = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(d).alias("delim")) for i, d in enumerate(candidates)])
    counted = head.select("file_name", "text", F.explode(cand).alias("c")).select(
        "file_name",
        F.col("c.rank").alias("rank"),
        F.col("c.delim").alias("delim"),
        (F.length("text") - F.length(F.replace(F.col("text"), F.col("c.delim"), F.lit("")))).alias("n"),
    )
    freq = counted.where(F.col("n") > 0).groupBy("file_name", "rank", "delim", "n").agg(F.count("*").alias("lines"))
    score = freq.groupBy("file_name", "rank", "delim").agg(F.max("lines").alias("score"))
    best = score.groupBy("file_name").agg(
        F.max_by(F.col("delim"), F.struct(F.col("score"), -F.col("rank"))).alias("delimiter")
    )
    files = lines.select("file_name").distinct()
    return files.join(best, "file_name", "left").select(
        "file_name", F.coalesce("delimiter", F.lit(";")).alias("delimiter")
    )


# ---------------------------------------------------------------- bank 3 statements


def bank3_files(lines: DataFrame) -> DataFrame:
    name = F.lower("file_name")
    return lines.where(name.contains("bank3") & name.endswith(".csv"))


def _bank3_headers(src: DataFrame) -> DataFrame:
    is_header = F.exists("cells", lambda c: c.contains(BANK3_HEADER_MARKER))
    return (
        src.where(is_header)
        .groupBy("file_name")
        .agg(F.min_by(F.struct("line_no", "cells"), F.col("line_no")).alias("h"))
        .select(
            "file_name",
            F.col("h.line_no").alias("header_line"),
            F.transform("h.cells", lambda c: normalize_name(F.regexp_replace(c, r"\([^)]*\)", ""))).alias("names"),
        )
    )


def bank3_accepted_files(lines: DataFrame) -> DataFrame:
    """Bank 3 files that carry the statement header."""
    src = landed_lines(bank3_files(lines)).withColumn("cells", split_csv(F.col("text")))
    return _bank3_headers(src).select("file_name")


def _pick(names: str, wanted: tuple[str, ...]) -> list[Column]:
    """Per-file 1-based positions of the wanted columns in the header names (0 when absent)."""
    return [F.array_position(F.col(names), F.lit(w)).cast("int").alias(f"_at_{w}") for w in wanted]


def _field(cells: str, name: str) -> Column:
    pos = F.col(f"_at_{name}")
    return F.when(pos > 0, F.get(F.col(cells), pos - 1))


def bank3_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bank 3 entries (not yet distinct) and the files rejected for lacking a header.

    Returns ``(entries, rejected)``; entries carry ``file_name`` and ``line_no``.
    Cells are split once per line; the header is resolved once per file into
    column positions, so each line only indexes into its cells.
    """
    src = landed_lines(bank3_files(lines)).withColumn("cells", split_csv(F.col("text")))
    headers = _bank3_headers(src).select("file_name", "header_line", F.size("names").alias("_width"), *_pick("names", BANK3_COLUMNS))
    # clean every cell before the join, so no expression after it mixes the two sides in a lambda
    body = src.withColumn("cells", F.transform("cells", _cell)).join(headers, "file_name")
    body = body.where(F.col("line_no") > F.col("header_line"))
    # pad with NULLs or cut to the header width
    padded = F.slice(F.concat(F.col("cells"), F.array_repeat(F.lit(None).cast("string"), F.col("_width"))), 1, F.col("_width"))
    body = body.withColumn("cells", padded).where(~F.forall("cells", lambda c: c.isNull()))
    typed = body.select(
        "file_name",
        "line_no",
        strict_dmy_date(_field("cells", "data_lancamento")).alias("data_lancamento"),
        strict_dmy_date(_field("cells", "data_contabil")).alias("data_contabil"),
        _field("cells", "titulo").alias("titulo"),
        _field("cells", "descricao").alias("descricao"),
        lenient_money(_field("cells", "entrada")).alias("entrada"),
        lenient_money(_field("cells", "saida")).alias("saida"),
        lenient_money(_field("cells", "saldo_do_dia")).alias("saldo_do_dia"),
    ).where(F.col("data_lancamento").isNotNull() & (F.col("entrada").isNotNull() | F.col("saida").isNotNull()))
    rejected = (
        bank3_files(lines)
        .select("file_name")
        .distinct()
        .join(headers.select("file_name"), "file_name", "left_anti")
        .withColumn("reason", F.lit("no_header"))
    )
    return typed, rejected


# ---------------------------------------------------------------- receivable exports


def receivable_files(lines: DataFrame) -> DataFrame:
    name = F.lower("file_name")
    return lines.where(name.startswith("recebimentos") & name.endswith(".csv"))


def receivable_file_status(lines: DataFrame) -> DataFrame:
    """Every file named like a receivable export with its admission status and reason."""
    name = F.lower("file_name")
    cands = landed_lines(lines.where(name.startswith("recebimentos")))
    per_file = cands.groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("first"),
        F.count_if(F.col("text") != "").alias("non_empty"),
    )
    first = F.regexp_replace(F.col("first"), r"^[\s﻿]+", "")
    status = (
        F.when(is_partial("file_name"), "partial")
        .when(~F.lower("file_name").endswith(".csv"), "not_csv")
        .when(first.startswith("<"), "html")
        .when(F.col("non_empty") <= 1, "empty")
        .otherwise("loaded")
    )
    return per_file.select("file_name", status.alias("status"))


def _receivable_headers(src: DataFrame) -> DataFrame:
    firsts = src.groupBy("file_name").agg(F.min_by("text", "line_no").alias("header_text"), F.min("line_no").alias("header_line"))
    return firsts.where(~F.regexp_replace("header_text", r"^[\s﻿]+", "").startswith("<")).select(
        "file_name", "header_line", F.transform(F.split("header_text", ";", -1), normalize_name).alias("names")
    )


def receivable_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, header_line, names)`` of the receivable exports that are not HTML pages."""
    return _receivable_headers(landed_lines(receivable_files(lines)))


def receivable_accepted_files(lines: DataFrame) -> DataFrame:
    """Receivable exports that are not HTML pages."""
    return receivable_headers(lines).select("file_name")


def receivable_records(lines: DataFrame) -> DataFrame:
    """Raw receivable records (18 text fields) with their file and line, HTML files left out."""
    src = landed_lines(receivable_files(lines)).withColumn(
        "cells", F.transform(F.split("text", ";", -1), lambda c: F.when(c != "", c))
    )
    headers = _receivable_headers(src).select("file_name", "header_line", *_pick("names", RECEIVABLE_COLUMNS))
    body = src.join(headers, "file_name").where((F.col("line_no") > F.col("header_line")) & (F.col("text") != ""))
    return body.select(*[_field("cells", n).alias(n) for n in RECEIVABLE_COLUMNS], "file_name", "line_no")


def distinct_receivables(records: DataFrame) -> DataFrame:
    """One row per distinct 18-field record with the greatest (file, line) it occurs at."""
    last = F.max(F.struct("file_name", "line_no"))
    return records.groupBy(*RECEIVABLE_COLUMNS).agg(last.alias("_last")).select(
        *RECEIVABLE_COLUMNS, F.col("_last.file_name").alias("last_file"), F.col("_last.line_no").alias("last_line")
    )
