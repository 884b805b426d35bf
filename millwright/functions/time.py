"""Time parsing and arithmetic as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a mandatory offset (or Z); fractions of a second optional.
ISO_DATETIME_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
# Calendar date written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text with offset to a UTC timestamp truncated to the second; NULL if invalid.

    Text without an offset, with impossible fields or of another shape gives NULL, never an
    error, so one bad message cannot stop a job.
    """
    ok = text.rlike(ISO_DATETIME_WITH_OFFSET)
    return F.when(ok, F.date_trunc("second", F.try_to_timestamp(text)))


def parse_due_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; NULL for other shapes or impossible dates (02-30)."""
    ok = text.rlike(ISO_DATE)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch; the difference of two counts minute boundaries crossed."""
    return F.floor(F.unix_seconds(ts) / F.lit(60))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with its offset (``Z`` in a UTC session), to the second."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssXXX")
