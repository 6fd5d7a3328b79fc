"""Fields of JSON documents that were parsed once into a VARIANT value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetline.functions.casts import _col


def json_field(document, path: str, dtype: str = "string") -> Column:
    """The value at ``path``, such as ``customer.phones.-1``, as ``dtype``; NULL where it is missing or of another kind.

    Steps are field names and positions in lists; negative positions count from the end.
    """
    value = _col(document)
    steps = path.split(".")
    while steps:
        plain = []
        while steps and not steps[0].startswith("-"):
            step = steps.pop(0)
            plain.append(f"[{step}]" if step.isdigit() else f"[{step!r}]")
        if plain:
            value = F.try_variant_get(value, "$" + "".join(plain), dtype if not steps else "variant")
        if steps:
            value = F.try_element_at(F.try_variant_get(value, "$", "array<variant>"), F.lit(int(steps.pop(0))))
            if not steps:
                value = F.try_variant_get(value, "$", dtype)
    return value


def json_length(document, path: str) -> Column:
    """Number of elements of the list at ``path``; NULL for anything but a list."""
    return F.size(json_field(document, path, "array<variant>"))


def json_kind(document, path: str) -> Column:
    """Kind of the value at ``path`` as Spark names it: ``ARRAY``, ``OBJECT``, ``STRING``, ``BIGINT``, ...; NULL if missing."""
    kind = F.schema_of_variant(json_field(document, path, "variant"))
    return F.regexp_extract(kind, "^[A-Z]+", 0)
