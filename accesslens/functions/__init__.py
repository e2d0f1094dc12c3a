"""Column expressions shared by the operators: text cleaning, line grammar and wall-clock time."""

from accesslens.functions.logline import (
    LINE_PATTERN,
    SPLIT_PREFIXES,
    classify_lines,
    render_line,
    request_parts,
)
from accesslens.functions.text import clean_utf8
from accesslens.functions.timefmt import (
    MONTHS,
    calendar_fields,
    seconds_of_ntz,
    time_label,
    wallclock_seconds,
    ntz_of_seconds,
)

__all__ = [
    "LINE_PATTERN",
    "MONTHS",
    "SPLIT_PREFIXES",
    "calendar_fields",
    "clean_utf8",
    "classify_lines",
    "ntz_of_seconds",
    "render_line",
    "request_parts",
    "seconds_of_ntz",
    "time_label",
    "wallclock_seconds",
]
