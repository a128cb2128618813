"""Business dates, weekday names and tolerant timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text as the scheduler prints it: four-digit year, then one- or
# two-digit month, day, hour, minute and second.
TIMESTAMP_FIELDS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def business_date(col: Column | str) -> Column:
    """Calendar date of a timestamp; any time of day is cut."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def leading_date(col: Column | str) -> Column:
    """Date from the leading ``yyyy-mm-dd`` of a text such as ``2024-01-05 00:00:00``
    or ``2024-01-05T18:30:00``; NULL when the text does not start with a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.regexp_extract(c, r"^\s*(\d{4}-\d{1,2}-\d{1,2})", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-M-d"))


def weekday_name(date_col: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "EEEE")


def parse_timestamp_text(text: Column) -> Column:
    """Read ``year-month-day hour:minute:second`` text (1-2 digit fields) as a
    naive timestamp; NULL for impossible values such as month 13 or second 60, or empty text."""
    t = F.trim(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIMESTAMP_FIELDS, i).cast("int")

    return F.when(
        t.rlike(TIMESTAMP_FIELDS) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, fractions kept, negatives allowed."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)


def night_of(time: Column | str) -> Column:
    """The date on which a night began: a night lasts from noon to noon."""
    return F.to_date((F.col(time) if isinstance(time, str) else time) - F.expr("INTERVAL 12 HOURS"))
