"""Hashed keys.

Two forms are used across the model:

* ``hash_key``        SHA-256 of the parts joined by ``||``; a null part is
                      left out together with its separator.
* ``hash_key_filled`` the same, but a null part counts as the empty string,
                      so every part keeps its position.

Both return lower-case hexadecimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def _as_text(part) -> Column:
    col = F.col(part) if isinstance(part, str) else part
    return col.cast("string")


def hash_key(*parts) -> Column:
    return F.sha2(F.concat_ws(SEPARATOR, *[_as_text(p) for p in parts]), 256)


def hash_key_filled(*parts) -> Column:
    return F.sha2(
        F.concat_ws(SEPARATOR, *[F.coalesce(_as_text(p), F.lit("")) for p in parts]), 256
    )
