"""Dates and instants written as ISO text.

Instants apply the written UTC offset; text without an offset is read as UTC,
whatever the session time zone.  Dates take the calendar date as written and
ignore any time or offset that follows it, so ``2019-03-01T23:30:00-05:00`` is
1 March as a date but 2 March 04:30 as an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
_NO_OFFSET = _TIME + "$"
_OFFSET = _TIME + r"\s?(Z|[+-]\d{2}:?\d{2})$"
_DATE_FIRST = r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s?(Z|[+-]\d{2}:?\d{2})?)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO instant text to a timestamp; a bare date is midnight UTC; else null."""
    text = F.trim(_col(c))
    normalised = (
        F.when(text.rlike(_BARE_DATE), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_NO_OFFSET), F.concat(text, F.lit("Z")))
        .when(text.rlike(_OFFSET), text)
    )
    return normalised.try_cast("timestamp")


def written_date(c) -> Column:
    """The calendar date written at the start of ISO text; a bare year is 1 January, other text null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DATE_FIRST), F.left(text, F.lit(10)).try_cast("date"))


def _utc_clock(ts) -> Column:
    """The UTC wall clock of an instant.

    Counted from the epoch, because a zone's own clock skips and repeats hours.
    """
    seconds = (F.unix_micros(_col(ts)).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_text(ts) -> Column:
    """Render an instant as UTC text to the second, independent of the session zone."""
    return F.left(_utc_clock(ts).cast("string"), F.lit(19))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return _utc_clock(ts).cast("date")
