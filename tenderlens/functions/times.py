"""Date and timestamp parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TEMPLATE = "0000-00-00T00:00:00.000000"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero-padding of month and day; null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC unless it has an offset; null if invalid."""
    is_ntz = text.rlike(rf"{_TIMESTAMP_PATTERN}\z")
    has_offset = text.rlike(rf"{_TIMESTAMP_PATTERN}{_OFFSET_PATTERN}\z")
    return F.when(is_ntz, from_utc_ntz(text.try_cast("timestamp_ntz"))).when(
        has_offset, text.try_cast("timestamp")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a ``TIMESTAMP``. A plain cast would use the session time zone."""
    return F.timestamp_seconds((timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18,6)"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC. Inverse of :func:`from_utc_ntz`."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def format_iso_timestamp(timestamp_ntz: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as an ISO string with six fractional digits.

    ``date_format`` uses the session time zone and would shift timestamps that fall in a DST gap.
    """
    return F.overlay(
        F.lit(_ISO_TEMPLATE), F.translate(timestamp_ntz.cast("string"), " ", "T"), 1
    )
