"""Event-time column expressions.

The activity feed carries event time as epoch milliseconds in text. A play's
start second is the epoch plus the whole seconds of ``ts`` (``div`` drops the
fraction toward zero), with no time zone applied, so results never depend on
the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def ts_millis(ts: str = "ts") -> Column:
    """``ts`` text read as a whole number of milliseconds; NULL when it is not one."""
    return F.expr(f"try_cast({ts} as bigint)")


def start_time(ts: str = "ts") -> Column:
    """Start second of an event from its ``ts`` text (NULL if not a whole number)."""
    return F.expr(f"timestampadd(SECOND, try_cast({ts} as bigint) div 1000, {EPOCH})")


def strict_start_time(ts: str = "ts") -> Column:
    """Start second, raising when ``ts`` is NULL or not a whole number.

    Used where the warehouse requires the value, such as the time table's key.
    """
    return F.expr(
        f"case when try_cast({ts} as bigint) is null "
        f"then raise_error(concat('ts is NULL or not a whole number: ', coalesce({ts}, 'NULL'))) "
        f"else timestampadd(SECOND, cast({ts} as bigint) div 1000, {EPOCH}) end"
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (0 = Sunday)."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": (F.dayofweek(ts) - 1).cast("int"),
    }


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def file_date(file_name: str = "file_name") -> Column:
    """Date written as yyyy-MM-dd at the start of a path's last component."""
    return F.expr(
        f"try_to_date(substring(regexp_extract({file_name}, '([^/]*)$', 1), 1, 10), 'yyyy-MM-dd')"
    )
