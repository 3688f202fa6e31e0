"""Date and time expressions over naive (``TIMESTAMP_NTZ``) timestamps.

Every job takes its as-of time as an explicit ``as_of`` argument; nothing
reads the wall clock, so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = str | dt.datetime | dt.date


def as_of_ts(as_of: AsOf) -> Column:
    """The as-of time as a ``TIMESTAMP_NTZ`` literal."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: AsOf) -> Column:
    return F.to_date(as_of_ts(as_of))


def month_start(as_of: AsOf) -> Column:
    return F.date_trunc("month", as_of_ts(as_of)).cast("timestamp_ntz")


def age_years(birthday: Column | str, on: Column) -> Column:
    """Whole years from ``birthday`` to the date ``on``: the year difference, one less while
    (month, day) of ``on`` precedes the birthday's. A NULL birthday gives 0; a future one is
    negative. Someone born on 29 February turns a year older on 1 March in common years."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    before = (F.month(on) < F.month(b)) | ((F.month(on) == F.month(b)) & (F.dayofmonth(on) < F.dayofmonth(b)))
    years = F.year(on) - F.year(b) - F.when(before, 1).otherwise(0)
    return F.coalesce(years, F.lit(0)).cast("int")


def week_start_sunday(ts: Column | str) -> Column:
    """The Sunday on or before the date of ``ts`` (weeks run Sunday to Saturday)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", s, e)


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' label of a timestamp (NULL stays NULL)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970, for exact differences and time spans."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)
