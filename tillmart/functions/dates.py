"""Month keys and run timestamps. Naive datetimes are UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str = "sales_date") -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than `month_key`."""
    return F.trunc(date_col, "month")


def sale_month() -> Column:
    """Return the `month_start` of ``sales_date``, aliased as ``month``."""
    return month_start().alias("month")


def month_key(date_col: Column | str = "sales_date") -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def as_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def now() -> datetime:
    """Return the current UTC time, used as the default run timestamp."""
    return as_utc(datetime.now(UTC))


def epoch_ms(moment: datetime) -> int:
    """Return milliseconds since the Unix epoch, used to identify a run and its snapshots."""
    return (as_utc(moment) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def landed_before(moment: Column) -> Column:
    """Check whether a sale landed before `moment`. A null ``landed_at`` always matches."""
    return F.isnull("landed_at") | (F.col("landed_at") < moment)
