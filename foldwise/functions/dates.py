"""Timestamp-to-date conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

from foldwise.functions.numeric import integer_divide

_MICROSECONDS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date, computed from epoch time to be independent of the session time zone."""
    epoch_micros = unix_micros(timestamp)
    midnight_micros = epoch_micros - pmod(epoch_micros, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date(
        integer_divide(midnight_micros, _MICROSECONDS_PER_DAY).cast("int")
    )
