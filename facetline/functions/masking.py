"""Masks for personal data shown in marts.

They hide most of a value but are not anonymisation: an address such as
``a@x.io`` or text without ``@`` passes unchanged, and a six-digit phone
number is shown whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetline.functions.casts import _col, blank_to_null


def mask_email(c) -> Column:
    """First character, ``***@`` and the domain; blank is NULL."""
    c = blank_to_null(_col(c))
    return F.regexp_replace(c, r"^([^@])[^@]+@", "$1***@")


def mask_phone(c) -> Column:
    """Trimmed numbers of six or more characters keep their first and last three."""
    t = blank_to_null(F.trim(_col(c)))
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.length(t) >= 6, F.concat(F.left(t, F.lit(3)), F.lit("***"), F.right(t, F.lit(3))))
        .otherwise(F.lit("***"))
    )


def mask_name(c) -> Column:
    """First word and the initial of the last word, then ``***``."""
    t = blank_to_null(F.trim(_col(c)))
    words = F.split(t, r"\s+")
    first = F.get(words, 0)
    last = F.get(words, F.size(words) - 1)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.size(words) == 1, F.concat(F.left(first, F.lit(1)), F.lit("***")))
        .otherwise(F.concat(first, F.lit(" "), F.left(last, F.lit(1)), F.lit("***")))
    )


def mask_birth_date(c) -> Column:
    """1 January of the birth year."""
    return F.trunc(_col(c).cast("date"), "year")
