"""JSON pages: texts that each hold an envelope around a list of records.

A loader lands every page as it came. Pages are parsed with a declared schema, so types don't drift with
what a page happens to hold, and a page whose text is not complete JSON is told apart instead of yielding
the records before the break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Times keep their microseconds in the text.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_BROKEN = "_broken_text"


def read_json_pages(pages: DataFrame, record_schema: str, envelope: str = "data", text: str = "body") -> DataFrame:
    """``pages`` with its records in place of the text: ``records``, and ``broken_text`` where the text doesn't parse.

    ``envelope`` is the field around the list of records. A broken or NULL text has NULL records; a whole
    page without that field has an empty list.
    """
    schema = f"`{envelope}` array<struct<{record_schema}>>, {_BROKEN} string"
    options = {**JSON_TIMES, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    page = pages.withColumn("_page", F.from_json(text, schema, options))
    whole = F.col(text).isNotNull() & F.col("_page").isNotNull() & F.col(f"_page.{_BROKEN}").isNull()
    others = [c for c in pages.columns if c != text]
    return page.select(
        *others,
        F.when(whole, F.coalesce(F.col("_page")[envelope], F.array())).alias("records"),
        F.when(~whole, F.coalesce(F.col(text), F.lit(""))).alias("broken_text"))


def page_text(records: Column, envelope: str = "data") -> Column:
    """The text of a page that holds ``records``, as ``read_json_pages`` reads it."""
    return F.to_json(F.struct(records.alias(envelope)), {**JSON_TIMES, "ignoreNullFields": "false"})
