"""Date and time parsing for dispatch records.

Dates arrive as text. The analyses read ``call_date`` strictly as
``yyyy-MM-dd``: four-digit year, two-digit month and day, a real calendar
date and nothing else. Any other value (``07/15/2018``, ``2018-02-30``, an
empty string, NULL) has no day. All helpers are built-in column expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenworks.functions.common import as_col

ISO_DAY_PATTERN = "yyyy-MM-dd"
ISO_DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_FIRST_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# available_dttm: MM/dd/yyyy hh:mm:ss with AM or PM (12-hour clock).
CLOCK_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
# What a plain string-to-date cast accepts: year, 1-2 digit month and day, then
# optionally a time after a space or 'T'.
LENIENT_DAY_REGEX = r"(?s)\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\z"


def strict_day(c: Column | str, fmt: str = ISO_DAY_PATTERN) -> Column:
    """The day of a date string read strictly; NULL when it does not fit.

    With the default pattern the text must be exactly ``yyyy-MM-dd`` and a real
    date. Another pattern is parsed with ``try_to_date`` alone, which is how the
    source's ``yyyy-mm-dd`` (minutes in place of months) can be reproduced.
    """
    c = as_col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == ISO_DAY_PATTERN:
        return F.when(c.rlike(ISO_DAY_REGEX), parsed)
    return parsed


def lenient_day(c: Column | str) -> Column:
    """The day a plain string-to-date cast gives: ``yyyy-M-d`` with an optional time, white space around it ignored."""
    c = F.regexp_replace(as_col(c), r"\A\s+|\s+\z", "")
    date_part = F.substring_index(F.substring_index(c, " ", 1), "T", 1)
    y = F.substring_index(date_part, "-", 1)
    m = F.substring_index(F.substring_index(date_part, "-", 2), "-", -1)
    d = F.substring_index(date_part, "-", -1)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(LENIENT_DAY_REGEX), F.try_to_date(text, ISO_DAY_PATTERN))


def written_day(c: Column | str) -> Column:
    """The day of a real date written ``yyyy-MM-dd`` or ``MM/dd/yyyy``, NULL for any other text."""
    return F.coalesce(strict_day(c), F.when(is_month_first_date(c), F.try_to_date(as_col(c), "MM/dd/yyyy")))


def is_month_first_date(c: Column | str) -> Column:
    """True when the text is a real date written ``MM/dd/yyyy``."""
    c = as_col(c)
    return F.coalesce(
        c.rlike(MONTH_FIRST_REGEX) & F.try_to_date(c, "MM/dd/yyyy").isNotNull(), F.lit(False)
    )


def clock_timestamp(c: Column | str) -> Column:
    """``available_dttm`` as a timestamp without time zone; NULL when it does not fit.

    One anchored pattern check, then the fixed-width fields are cut out by
    position and assembled directly, so the result does not depend on the
    session time zone (no hour is lost or shifted on daylight-saving days).
    Hours run 01 to 12; 12 AM is midnight.
    """
    c = as_col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    hour12, minute, second = part(12, 2), part(15, 2), part(18, 2)
    hour = (hour12 % 12) + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    ok = c.rlike(CLOCK_REGEX) & hour12.between(1, 12) & (minute <= 59) & (second <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, minute, second))


def month_text(day: Column) -> Column:
    """The day's year and month as ``yyyy-MM`` text."""
    return F.date_format(day, "yyyy-MM")


def iso_week(day: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start Monday)."""
    return F.weekofyear(day)


def iso_week_year(day: Column) -> Column:
    """ISO week-based year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(day, 3 - ((F.dayofweek(day) + 5) % 7)))


def iso_weekday(day: Column) -> Column:
    """ISO day of the week, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(day) + 5) % 7) + 1
