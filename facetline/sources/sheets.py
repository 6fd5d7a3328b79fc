"""Landed spreadsheet grids to typed tables.

A spreadsheet loader lands each sheet as rows of ``(sheet, row_no, cells)``,
``cells`` being the row's cell texts from column A. This module finds each
sheet's header, promotes it to column names and reads the rows below it as
typed columns.

The layout of a sheet (header row, left offset, width) is one small
aggregate per sheet joined back to its rows, so every row is handled in the
task that holds it; nothing is collected to the driver and no sheet is
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetline.functions.casts import safe_boolean, safe_number, safe_temporal
from facetline.functions.timefn import serial_to_timestamp

# Header text that reads as a number cannot name a column.
NUMERIC_TEXT = r"^\s*[+-]?[0-9]+([.,][0-9]+)?\s*$"

# Type names accepted in a column mapping besides Spark's numeric ones.
TEXT_TYPES = ("string",)
SERIAL_TYPES = {"serial_timestamp": "timestamp_ntz", "serial_date": "date"}


def _blank_to_null(cells: Column) -> Column:
    return F.transform(F.coalesce(cells, F.array().cast("array<string>")),
                       lambda c: F.when(F.trim(c) != "", c))


def _last_filled(cells: Column) -> Column:
    """1-based position of the last non-NULL cell, 0 when none."""
    flags = F.reverse(F.transform(cells, lambda c: c.isNotNull()))
    pos = F.array_position(flags, F.lit(True))
    return F.when(pos > 0, F.size(cells) - pos + 1).otherwise(F.lit(0))


def _first_filled(cells: Column) -> Column:
    """1-based position of the first non-NULL cell, 0 when none."""
    return F.array_position(F.transform(cells, lambda c: c.isNotNull()), F.lit(True)).cast("int")


def sheet_layout(grid: DataFrame) -> DataFrame:
    """Per sheet: header row, left offset, width and column names.

    Empty rows at the top and empty columns at the left are skipped. The
    first non-empty row is the header when every cell in it is text that is
    not a number and no two cells repeat; its cells, trimmed, name the
    columns. Otherwise the columns are ``col_1``, ``col_2``, ... and that row
    stays as data.
    """
    g = grid.select("sheet", "row_no", _blank_to_null(F.col("cells")).alias("cells"))
    g = g.filter(F.exists("cells", lambda c: c.isNotNull()))
    per = g.groupBy("sheet").agg(
        F.min("row_no").alias("first_row"),
        F.min(_first_filled(F.col("cells"))).alias("left"),
        F.min_by("cells", "row_no").alias("first_cells"),
        F.max(_last_filled(F.col("cells"))).alias("right"))
    header = F.transform(F.slice("first_cells", F.col("left"), F.greatest(_last_filled(F.col("first_cells"))
                                                                          - F.col("left") + 1, F.lit(1))),
                         lambda c: F.trim(c))
    valid = (F.forall(header, lambda c: c.isNotNull() & ~c.rlike(NUMERIC_TEXT))
             & (F.size(F.array_distinct(header)) == F.size(header)))
    per = per.select("sheet", "first_row", "left", "right", header.alias("header"), valid.alias("has_header"))
    width = F.when(F.col("has_header"), F.size("header")).otherwise(F.col("right") - F.col("left") + 1)
    generic = F.transform(F.sequence(F.lit(1), width), lambda i: F.concat(F.lit("col_"), i.cast("string")))
    return per.select(
        "sheet", "has_header", "left", width.alias("width"),
        F.when(F.col("has_header"), F.col("first_row")).otherwise(F.col("first_row") - 1).alias("header_row"),
        F.when(F.col("has_header"), F.col("header")).otherwise(generic).alias("names"))


def sheet_records(grid: DataFrame) -> DataFrame:
    """Data rows of every sheet as ``(sheet, row_no, record)``, ``record``
    mapping column name to cell text.

    Rows above and at the header and empty rows are skipped; short rows are
    padded with NULL and cells past the header's width dropped; empty text
    is NULL.
    """
    layout = sheet_layout(grid)
    g = grid.select("sheet", "row_no", _blank_to_null(F.col("cells")).alias("cells"))
    g = g.filter(F.exists("cells", lambda c: c.isNotNull()))
    j = g.join(layout, "sheet").filter(F.col("row_no") > F.col("header_row"))
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                         lambda i: F.get(F.col("cells"), i + F.col("left") - 1))
    return j.select("sheet", "row_no", F.map_from_arrays("names", padded).alias("record"))


def _typed(text: Column, dtype: str) -> Column:
    t = dtype.lower()
    if t in TEXT_TYPES:
        return text
    if t in SERIAL_TYPES:
        return serial_to_timestamp(safe_number(F.trim(text), "double"), SERIAL_TYPES[t])
    if t == "boolean":
        return safe_boolean(text)
    if t in ("date", "timestamp", "timestamp_ntz"):
        return safe_temporal(F.trim(text), t)
    return safe_number(F.trim(text), t)


def sheet_to_table(grid: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Typed table of the grid's data rows.

    ``columns`` maps a header text (or ``col_N`` for sheets without a
    header) to ``(output name, type)``. Types are ``string``, Spark numeric
    and temporal types, ``boolean``, and ``serial_timestamp`` /
    ``serial_date`` for spreadsheet day serials. Text that does not parse is
    NULL. The output keeps the sheet name and the row number.
    """
    r = sheet_records(grid)
    return r.select(F.col("sheet").alias("_sheet"), F.col("row_no").alias("_row_no"),
                    *[_typed(F.col("record")[h], dtype).alias(name) for h, (name, dtype) in columns.items()])
