"""Load timestamp and UTC date helpers, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

_MICROSECONDS_PER_DAY = 86_400_000_000


def current_load_time() -> datetime:
    """Return the current UTC time, truncated to seconds, for use as a load timestamp."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({column})"
    midnight = f"{micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})"
    return expr(
        f"date_from_unix_date(CAST(({midnight}) DIV {_MICROSECONDS_PER_DAY} AS INT))"
    )


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp column's UTC month."""
    return trunc(utc_day(column), "month")
