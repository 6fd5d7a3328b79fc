"""Tolerant casts of dirty text.

A failed cast yields the default instead of failing the job. Patterns are
anchored with ``\\z`` so that a trailing newline does not pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
JSON_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?(E[+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

TRUE_WORDS = ("true", "yes", "1", "on")
FALSE_WORDS = ("false", "no", "0", "off", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _default(default, dtype: str) -> Column:
    return F.lit(None).cast(dtype) if default is None else F.lit(default).cast(dtype)


def safe_number(c, dtype: str = "decimal(20,4)", default=None) -> Column:
    """Cast text to a number only when it is a plain decimal (no spaces,
    exponents or bare leading dots); integer types also refuse a fraction.
    Overflow gives the default as well."""
    c = _col(c)
    integral = dtype.lower() in ("int", "integer", "bigint", "long", "smallint", "tinyint")
    pattern = INTEGER_TEXT if integral else DECIMAL_TEXT
    return F.coalesce(F.when(c.rlike(pattern), c.try_cast(dtype)), _default(default, dtype))


def json_number(c, dtype: str = "decimal(20,4)") -> Column:
    """A number that was read from JSON as text, where large ones come with an exponent."""
    c = _col(c)
    return F.when(c.rlike(JSON_NUMBER_TEXT), c.try_cast(dtype))


def safe_boolean(c, default=None) -> Column:
    """Read yes/no words, 0/1 and on/off (trimmed, any case) as a boolean."""
    word = F.lower(F.trim(_col(c).cast("string")))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(_default(default, "boolean"))
    )


def safe_temporal(c, dtype: str = "date", default=None) -> Column:
    """Cast text starting with ``YYYY-MM-DD`` to a date or timestamp;
    impossible dates give the default."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(DATE_PREFIX), c.try_cast(dtype)), _default(default, dtype))


def blank_to_null(c) -> Column:
    """Empty or whitespace-only text becomes NULL."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)
