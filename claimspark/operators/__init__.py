"""Domain-free DataFrame operators used by the layered jobs."""

from claimspark.operators.dedup import (
    first_per_key,
    key_counts,
    latest_per_key,
    rows_of_repeated_keys,
)
from claimspark.operators.quarantine import first_failing_rule

__all__ = [
    "first_per_key",
    "key_counts",
    "latest_per_key",
    "rows_of_repeated_keys",
    "first_failing_rule",
]
