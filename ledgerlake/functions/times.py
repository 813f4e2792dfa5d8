"""Time-zone-free timestamp helpers.

Ledger times are TIMESTAMP_NTZ (wall-clock values without a zone). A Python
``datetime`` passed to ``F.lit`` becomes a zoned TIMESTAMP interpreted in the
Python process's zone and shifted by the session's, so run times are built
from their text instead, and differences are taken between NTZ values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value=None) -> Column:
    """A TIMESTAMP_NTZ column for a Column, ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text.

    ``None`` is the query's current local time (the run time of a scheduled build).
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)
