"""Daily market snapshots from fetched JSON documents.

A market-data loader fetches documents of several kinds (a price index, a
price matrix, ratio models, market depth) and lands them as ``(kind,
fetched_at, body)`` with the JSON text as it came. This module keeps one
document per kind and day and lifts the fields each kind reports.

The day is the first ten characters of the document's ``ts`` field, or the
fetch date when that is missing or unreadable. Among documents of one kind
and day the newest fetch wins. The selection is a per-key window with the
row filter next to it, so each task sends one row per key to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetline.functions.casts import safe_temporal
from facetline.operators.dedup import latest_by_key

# Fields lifted out of each kind of document: output column -> (JSON path, type).
SNAPSHOT_FIELDS: Mapping[str, Mapping[str, tuple[str, str]]] = {
    "index": {
        "index_value": ("$.index.value", "double"),
        "change_1d": ("$.index.change_1d", "double"),
        "change_30d": ("$.index.change_30d", "double"),
        "sample_size": ("$.index.sample_size", "bigint"),
        "currency": ("$.currency", "string"),
    },
    "price_matrix": {
        "shape": ("$.shape", "string"),
        "currency": ("$.currency", "string"),
        "cells": ("$.cells", "string"),
    },
    "ratio_models": {
        "model_version": ("$.model.version", "string"),
        "coefficients": ("$.model.coefficients", "string"),
    },
    "depth": {
        "listings": ("$.depth.listings", "bigint"),
        "median_days_listed": ("$.depth.median_days_listed", "double"),
    },
}


def snapshot_date(body, fetched_at) -> F.Column:
    """Date of a document: ``ts[:10]`` when it reads as a date, else the fetch date."""
    ts = F.get_json_object(body if not isinstance(body, str) else F.col(body), "$.ts")
    fetched = fetched_at if not isinstance(fetched_at, str) else F.col(fetched_at)
    return F.coalesce(safe_temporal(F.substring(ts, 1, 10), "date"), F.to_date(fetched))


def market_snapshots(docs: DataFrame, kind: str, fields: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row per day of the documents of ``kind``, with the payload kept
    and the kind's fields lifted out of it.

    ``docs`` rows are ``(kind, fetched_at, body)``. A field whose text does
    not convert to its type is NULL; a document whose body is not JSON keeps
    its row, dated by its fetch, with every lifted field NULL.
    """
    fields = SNAPSHOT_FIELDS[kind] if fields is None else fields
    d = docs.filter(F.col("kind") == kind).select(
        "kind", "fetched_at", "body", snapshot_date("body", "fetched_at").alias("snapshot_date"))
    d = latest_by_key(d, ["kind", "snapshot_date"], ["fetched_at", "body"])
    lifted = [F.get_json_object("body", path).try_cast(dtype).alias(name) for name, (path, dtype) in fields.items()]
    return d.select("snapshot_date", "kind", "fetched_at", *lifted, F.col("body").alias("payload"))
