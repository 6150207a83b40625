"""Text tests and extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An 8-4-4-4-12 hexadecimal UUID, in either case; the matched text keeps its case.
UUID_PATTERN = r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is null or holds only spaces (tabs are not blank)."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def first_uuid(*texts) -> Column:
    """The first UUID found in the texts, searched in order; null if none."""
    found = [F.regexp_substr(_col(t), F.lit(UUID_PATTERN)) for t in texts]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def first_coding(codings, field: str) -> Column:
    """A field of the first element of a coding array; null when the array is empty."""
    return F.try_element_at(_col(codings), F.lit(1)).getField(field)
