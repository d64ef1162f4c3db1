"""Date and time expressions. The mart stores timestamps in UTC as ``timestamp_ntz``.

Several built-ins, including ``date_trunc``, convert through the session time zone and shift timestamps that fall
into a daylight-saving gap. The expressions here do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(ts: datetime) -> Column:
    return lit(ts.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp_literal(EPOCH))


def period_index(ts: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``ts``, from the Unix epoch. ``duration`` must be whole minutes."""
    epoch_minutes = (
        unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)
    ) * 60 + minute(ts)
    return floor(epoch_minutes / (duration // timedelta(minutes=1)))


def period_start(ts: Column, duration: timedelta) -> Column:
    """Return the start of the period containing ``ts``."""
    return timestamp_literal(EPOCH) + interval_literal(duration) * period_index(
        ts, duration
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")
