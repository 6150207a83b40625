"""Money and numeric text.

Sums and means of amounts are computed over a fixed-point decimal and only
then turned back into doubles, so the result does not depend on how rows are
split over partitions or in what order partial sums are combined.  Amounts that
do not fit the decimal are summed as doubles, together with all others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type for money aggregation: 26 integer digits, 12 decimals.
MONEY_DECIMAL = "decimal(38,12)"

# A number as JSON writes it.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A plain decimal number: optional minus sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(c) -> Column:
    """Numeric text (a JSON number or a quoted number) to double; else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def is_plain_decimal(c) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(_PLAIN_DECIMAL), F.lit(False))


def amount_parts(c) -> tuple[Column, Column]:
    """An amount as a decimal, or, where it is too large to be summed as one, as a double; the other part is null.

    For sums that are built up in steps; the total is the sum of both parts' sums.
    """
    amount = _col(c).cast("double")
    small = F.abs(amount) < 1e15
    return F.when(small, amount.try_cast(MONEY_DECIMAL)), F.when(~small, amount)


def exact_sum(c) -> Column:
    """Sum ignoring nulls, null when every input is null."""
    amount = _col(c).cast("double")
    exact = amount.try_cast(MONEY_DECIMAL)
    total = F.try_sum(exact).cast("double")
    return F.when(F.count(exact) == F.count(amount), F.coalesce(total, F.sum(amount))).otherwise(F.sum(amount))


def exact_avg(c) -> Column:
    """Mean ignoring nulls, null when every input is null."""
    return F.try_divide(exact_sum(c), F.count(_col(c)))
