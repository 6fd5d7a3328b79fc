"""Text helpers: name parts, label rules, bands and keys."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from facetline.functions.casts import _col


def name_part(c, sep: str, n: int) -> Column:
    """The n-th (1-based) field of a delimited name, trimmed; ``''`` if missing."""
    return F.trim(F.coalesce(F.split_part(_col(c), F.lit(sep), F.lit(n)), F.lit("")))


def map_labels(c, rules: Sequence[tuple[str, Sequence[str], str]], default) -> Column:
    """First matching rule wins. A rule is ``(kind, patterns, label)`` with kind
    ``"eq"`` (exact) or ``"contains"`` (substring)."""
    c = _col(c)
    out = None
    for kind, patterns, label in rules:
        if kind == "eq":
            cond = c.isin(*patterns)
        else:
            cond = None
            for p in patterns:
                term = c.contains(p)
                cond = term if cond is None else (cond | term)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if out is None else out.otherwise(default_col)


def band(c, edges: Sequence, labels: Sequence[str], upper_inclusive: bool) -> Column:
    """Label by the first edge above the value (or at it, when inclusive);
    values past the last edge, and NULL, take the last label."""
    c = _col(c)
    out = None
    for edge, label in zip(edges, labels):
        cond = (c <= edge) if upper_inclusive else (c < edge)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(labels[len(edges)]))


def surrogate_key(*cols) -> Column:
    """MD5 of the parts joined by ``_``, NULL parts read as empty text."""
    return F.md5(F.concat_ws("_", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]))


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in normaliser; this Arrow-batched helper is the only
    Python on the path and sees one short label at a time.
    """
    return _nfc(_col(c))


def folded(c) -> Column:
    """Label text for matching: NFC, trimmed and lower-cased."""
    return F.lower(F.trim(nfc(c)))


def strip_tags(text) -> Column:
    """Text without its HTML tags."""
    return F.regexp_replace(text, "<[^>]+>", "")
