"""Turn messy spreadsheet grids into named records.

Input rows are ``(file, row_no, cells array<string>)``.  Per file:

1. header: the first row that, together with the next row, has at least
   ``min_filled`` non-blank cells (the file's first row when there is none);
2. data: rows after the header up to, not including, the first all-blank row;
3. names: header cells normalised and made unique, blank ones named
   ``unnamed_<position>``;
4. ghost columns: columns with a blank header or without any non-blank data
   cell in the file are dropped.

Everything is a window partitioned by file (a spreadsheet is bounded by its
format, 65,536 rows for .xls) or an aggregate per file, so files are cleaned in
parallel and no file-level state goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sudsflow.functions.text import is_blank, normalize_name, unique_names
from sudsflow.sources.landing import without_copies


def _non_blank_count(cells: Column) -> Column:
    return F.size(F.filter(cells, lambda c: ~is_blank(c)))


def header_names(header: Column) -> Column:
    """Normalised, unique column names for an array of header cells."""
    named = F.transform(
        header,
        lambda c, i: F.when(is_blank(c) | (normalize_name(c) == ""), F.concat(F.lit("unnamed_"), (i + 1).cast("string"))).otherwise(
            normalize_name(c)
        ),
    )
    return unique_names(named)


def _marked_rows(grid: DataFrame, file_col: str, row_col: str, cells_col: str, min_filled: int) -> DataFrame:
    """All rows with ``_filled``, ``_header_row`` and ``_footer_row``, the first blank row below the header."""
    g = without_copies(grid.select(file_col, row_col, cells_col), file_col, row_col)
    g = g.withColumn("_filled", _non_blank_count(F.col(cells_col)))
    ordered = Window.partitionBy(file_col).orderBy(row_col)
    whole = Window.partitionBy(file_col)
    g = g.withColumn("_next_filled", F.lead("_filled").over(ordered))
    start = (F.col("_filled") >= min_filled) & (F.col("_next_filled") >= min_filled)
    g = g.withColumn(
        "_header_row",
        F.coalesce(F.min(F.when(start, F.col(row_col))).over(whole), F.min(row_col).over(whole)),
    )
    after = F.col(row_col) > F.col("_header_row")
    return g.withColumn("_footer_row", F.min(F.when(after & (F.col("_filled") == 0), F.col(row_col))).over(whole)).withColumn(
        "_header", F.first(F.when(F.col(row_col) == F.col("_header_row"), F.col(cells_col)), ignorenulls=True).over(whole)
    )


def locate_table(
    grid: DataFrame,
    file_col: str = "file_name",
    row_col: str = "row_no",
    cells_col: str = "cells",
    min_filled: int = 4,
    with_names: bool = False,
) -> DataFrame:
    """Data rows of every file with the file's header cells attached.

    Returns ``file, row_no, cells, header`` (and ``_names``, the cleaned column
    names computed once on the header row, when ``with_names``) for the rows
    between the header and the footer.
    """
    g = _marked_rows(grid, file_col, row_col, cells_col, min_filled)
    extra = []
    if with_names:
        on_header = F.when(F.col(row_col) == F.col("_header_row"), header_names(F.col(cells_col)))
        g = g.withColumn("_names", F.first(on_header, ignorenulls=True).over(Window.partitionBy(file_col)))
        extra = [F.col("_names")]
    data = g.where((F.col(row_col) > F.col("_header_row")) & (F.col("_footer_row").isNull() | (F.col(row_col) < F.col("_footer_row"))))
    return data.select(F.col(file_col), F.col(row_col), F.col(cells_col), F.col("_header").alias("header"), *extra)


def footer_rows(
    grid: DataFrame, file_col: str = "file_name", row_col: str = "row_no", cells_col: str = "cells", min_filled: int = 4
) -> DataFrame:
    """``file, row_no, cells, header`` of the rows from the first blank row on, which hold totals and notes."""
    g = _marked_rows(grid, file_col, row_col, cells_col, min_filled)
    return g.where(F.col(row_col) >= F.col("_footer_row")).select(file_col, row_col, cells_col, F.col("_header").alias("header"))


def clean_grids(
    grid: DataFrame,
    file_col: str = "file_name",
    row_col: str = "row_no",
    cells_col: str = "cells",
    min_filled: int = 4,
) -> DataFrame:
    """``(file, row_no, record map<string,string>)`` for every kept data row.

    The columns holding data in a file are found with a window over the same
    file partition as the header search (the distinct patterns of non-blank
    positions, unioned), so no join is needed and every expression reads one row.
    """
    data = locate_table(grid, file_col, row_col, cells_col, min_filled, with_names=True)
    positions = F.sequence(F.lit(0), F.greatest(F.size(cells_col), F.size("header")) - 1)
    pattern = F.filter(positions, lambda i: ~is_blank(F.get(F.col(cells_col), i)))
    whole = Window.partitionBy(file_col)
    data = data.withColumn("_used", F.array_distinct(F.flatten(F.collect_set(pattern).over(whole))))
    data = data.withColumn(
        "_kept",
        F.filter(
            F.sequence(F.lit(0), F.size("header") - 1),
            lambda i: ~is_blank(F.get(F.col("header"), i)) & F.array_contains(F.col("_used"), i),
        ),
    )
    record = F.map_from_entries(
        F.transform("_kept", lambda i: F.struct(F.get(F.col("_names"), i).alias("k"), F.get(F.col(cells_col), i).alias("v")))
    )
    return data.where(F.size("header") > 0).select(F.col(file_col), F.col(row_col), record.alias("record"))


def grid_fields(
    grid: DataFrame,
    fields: dict[str, tuple[str, ...]],
    file_col: str = "file_name",
    row_col: str = "row_no",
    cells_col: str = "cells",
    min_filled: int = 4,
) -> DataFrame:
    """Selected columns of every kept data row, by cleaned header name.

    ``fields`` maps an output column to the header names that may carry it, in
    order of preference (a row takes the first that holds a value).  Header
    names, the columns holding data and the position of every field are
    resolved once per file on a one-row-per-file table; each data row then only
    indexes into its cells.  Same header, footer and ghost-column rules as
    :func:`clean_grids`.
    """
    data = locate_table(grid, file_col, row_col, cells_col, min_filled)
    positions = F.sequence(F.lit(0), F.greatest(F.size(cells_col), F.size("header")) - 1)
    per_file = (
        data.select(
            file_col,
            "header",
            F.explode(F.filter(positions, lambda i: ~is_blank(F.get(F.col(cells_col), i)))).alias("_pos"),
        )
        .groupBy(file_col)
        .agg(F.first("header").alias("_header"), F.collect_set("_pos").alias("_used"))
        .withColumn("_names", header_names(F.col("_header")))
    )

    def at(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        kept = ~is_blank(F.get(F.col("_header"), pos - 1)) & F.array_contains(F.col("_used"), pos - 1)
        return F.when((pos > 0) & kept, pos).otherwise(F.lit(0))

    wanted = sorted({n for names in fields.values() for n in names})
    per_file = per_file.select(file_col, *[at(n).alias(f"_at_{n}") for n in wanted])

    def value(name: str) -> Column:
        pos = F.col(f"_at_{name}")
        return F.when(pos > 0, F.get(F.col(cells_col), pos - 1))

    out = data.join(per_file, file_col).where(F.size("header") > 0)
    return out.select(
        F.col(file_col),
        F.col(row_col),
        *[F.coalesce(*[value(n) for n in names]).alias(col) for col, names in fields.items()],
    )


def header_columns(
    grid: DataFrame,
    file_col: str = "file_name",
    row_col: str = "row_no",
    cells_col: str = "cells",
    min_filled: int = 4,
) -> DataFrame:
    """``(file, header cells)`` of each file, using the same header rule as :func:`clean_grids`."""
    g = without_copies(grid.select(file_col, row_col, cells_col), file_col, row_col)
    g = g.withColumn("_filled", _non_blank_count(F.col(cells_col)))
    ordered = Window.partitionBy(file_col).orderBy(row_col)
    g = g.withColumn("_next_filled", F.lead("_filled").over(ordered))
    start = (F.col("_filled") >= min_filled) & (F.col("_next_filled") >= min_filled)
    firsts = g.groupBy(file_col).agg(
        F.min_by(F.col(cells_col), F.when(start, F.col(row_col))).alias("_h"),
        F.min_by(F.col(cells_col), F.col(row_col)).alias("_first"),
    )
    return firsts.select(file_col, F.coalesce("_h", "_first").alias("header"))
