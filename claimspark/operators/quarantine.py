"""Rule-based quarantine: tag each failing row with the first rule it breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failure condition holds; null if none does."""
    reason = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason
