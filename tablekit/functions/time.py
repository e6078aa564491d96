"""Date and time expressions.  All of them work on UTC wall-clock values (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c, truncate_to_second: bool = True) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz``, cut to the whole second by default.

    Built by adding to the epoch, so the session time zone plays no part.
    """
    c = _col(c)
    if truncate_to_second:
        return F.timestamp_add("SECOND", F.floor(c / 1000), F.expr(_EPOCH_NTZ))
    return F.timestamp_add("MILLISECOND", c, F.expr(_EPOCH_NTZ))


def calendar_parts(c, prefix: str = "") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Monday = 0).

    ``year`` is the calendar year of the date, so 2018-12-31 is week 1 of year 2018.
    """
    c = _col(c)
    return {
        f"{prefix}hour": F.hour(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}week": F.weekofyear(c),
        f"{prefix}month": F.month(c),
        f"{prefix}year": F.year(c),
        f"{prefix}weekday": F.weekday(c),
    }


def is_weekend(c) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(c)) >= 5


def parse_yyyymmdd(c) -> Column:
    """An integer such as 20180726 to a date; null when it is not a valid date."""
    return F.to_date(F.try_to_timestamp(_col(c).cast("string"), F.lit("yyyyMMdd")))
