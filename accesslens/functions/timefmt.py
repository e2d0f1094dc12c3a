"""Wall-clock time arithmetic that does not depend on the session time zone.

Log times are wall-clock readings. Every report works on ``sec``: whole seconds since
1970-01-01 00:00:00 on that wall clock. Parsing appends an explicit ``+0000`` zone before
``try_to_timestamp`` and formatting goes through ``date_from_unix_date`` and integer arithmetic,
so daylight-saving gaps of the session zone can never move a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as they appear in log times.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The fixed-width wall-clock prefix of a log time, e.g. 01/Jul/1995:00:00:01.
TIME_TEXT_PATTERN = r"^\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wallclock_seconds(time_text: Column) -> Column:
    """Seconds since the epoch of the first 20 characters of a log time, or null if unreadable.

    The month must be spelled exactly as in ``MONTHS`` and the date must exist (no 31/Jun).
    Whatever follows the 20 characters, the offset included, is ignored.
    """
    head = F.substring(time_text, 1, 20)
    number = lambda at: F.substring(head, at, 2).cast("int")
    month = F.substring(F.lit("".join(f"{i:02}" for i in range(1, 13))), ((F.instr(F.lit("".join(MONTHS)), F.substring(head, 4, 3)) + 2) / 3 * 2 - 1).cast("int"), F.lit(2))
    date = F.concat(F.substring(head, 8, 4), F.lit("-"), month, F.lit("-"), F.substring(head, 1, 2)).try_cast("date")
    seconds = F.unix_date(date).cast("long") * 86400 + number(13) * 3600 + number(16) * 60 + number(19)
    return F.when(head.rlike(TIME_TEXT_PATTERN), seconds)


def ntz_of_seconds(sec: Column) -> Column:
    """The ``timestamp_ntz`` of wall-clock epoch seconds."""
    return F.timestamp_add("SECOND", sec, F.expr(_EPOCH_NTZ))


def seconds_of_ntz(ts: Column) -> Column:
    """Wall-clock epoch seconds of a ``timestamp_ntz`` (fractions of a second dropped)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), ts)


def day_of_seconds(sec: Column) -> Column:
    """The calendar date holding wall-clock second ``sec``."""
    return F.date_from_unix_date(F.floor(sec / 86400).cast("int"))


def calendar_fields(sec: Column) -> dict[str, Column]:
    """Year, month, day, hour, minute and second of wall-clock epoch seconds."""
    day = day_of_seconds(sec)
    of_day = F.pmod(sec, F.lit(86400))
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": (of_day / 3600).cast("int"),
        "minute": (F.pmod(sec, F.lit(3600)) / 60).cast("int"),
        "second": F.pmod(sec, F.lit(60)).cast("int"),
    }


def time_label(sec: Column, offset: str = "-0400") -> Column:
    """Report label ``dd/Mon/yyyy:HH:mm:ss <offset>`` of wall-clock epoch seconds."""
    f = calendar_fields(sec)
    return F.format_string(
        "%s:%02d:%02d:%02d %s",
        F.date_format(day_of_seconds(sec), "dd/MMM/yyyy"),
        f["hour"],
        f["minute"],
        f["second"],
        F.lit(offset),
    )
