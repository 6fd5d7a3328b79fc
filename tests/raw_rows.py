"""Raw tables built from a few rows that name only the columns a test needs."""

from __future__ import annotations

from pyspark.sql.types import _parse_datatype_string

from facetline.sources.schemas import ddl


def raw_table(spark, table: str, *rows: dict):
    """Rows of a declared raw table; columns that a row leaves out are NULL."""
    schema = _parse_datatype_string(ddl(table))
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
