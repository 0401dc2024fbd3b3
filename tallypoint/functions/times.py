"""UTC date and hour helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_date

_EPOCH = date(1970, 1, 1)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds(`{column}`) / 86400)))")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_seconds(floor(unix_seconds(`{column}`) / 3600) * 3600)")


def within_utc_days(column: str, days: Iterable[date]) -> Column:
    """Check if a timestamp falls on one of ``days``, with a range filter for Parquet pushdown."""
    epoch_days = sorted(map(day_number, days))
    if not epoch_days:
        return lit(False)
    start, end = (
        f"timestamp_seconds({day * 86400})"
        for day in (epoch_days[0], epoch_days[-1] + 1)
    )
    in_range = expr(f"`{column}` >= {start} AND `{column}` < {end}")
    return in_range & unix_date(utc_day(column)).isin(epoch_days)


def day_number(day: date) -> int:
    """Return the number of days since 1970-01-01, matching ``unix_date``."""
    return (day - _EPOCH).days


def epoch_day_to_date(epoch_day: int) -> date:
    return _EPOCH + timedelta(epoch_day)
