"""Pipelines composed from the operators: staging, sales, CRM, chat, catalog,
inventory, finance, marketing and service levels.

Each module has pure functions from DataFrames to a DataFrame, plus
``build_*`` jobs that take ``(spark, tables_dir)`` and read the raw tables.
"""

from __future__ import annotations

import os


def reference_sql(name: str, start: str | None = None) -> str:
    """SQL text of a query's independent DuckDB statement, stored beside the code.

    ``start`` names a file of common table expressions that the statement goes on from.
    """
    text = []
    for part in filter(None, (start, name)):
        with open(os.path.join(os.path.dirname(__file__), "sql", f"{part}.sql"), encoding="utf-8") as fh:
            text.append(fh.read())
    return "".join(text)
