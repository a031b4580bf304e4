"""Column expressions that parse charging preferences from service log lines.

Example line::

    [03.12.2025 18:04:09] INFO chid: QV00123456 Updated eco mode data fetched successfully (string) 6:30 int32=80
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    split,
    substring_index,
    try_make_timestamp,
    when,
)

# The message that identifies a preference line, and the patterns for its four fields in their required order.
PREFERENCE_MARKER = "Updated eco mode data fetched successfully"
FIELD_PATTERNS = {
    "logged_text": r"\[([0-9. :]+)\]",
    "serial_id": r"chid:\p{IsWhite_Space}([\p{L}\p{N}_]+)",
    "ready_time": r"\)\p{IsWhite_Space}([0-9]{1,2}:[0-9]{2})",
    "target_text": r"int32=([0-9]{1,3})",
}
# day.month.year hour:minute:second. Zero-padding is optional; year 0 and leap seconds are rejected.
LOG_TIME_PATTERN = r"^\d\d?\.\d\d?\.(?!0000)\d{4} +\d\d?:\d\d?:[0-5]?\d$"


def has_preference_marker(line_col: str) -> Column:
    return col(line_col).contains(PREFERENCE_MARKER)


def preference_fields(line_col: str) -> Column:
    """Extract the ``FIELD_PATTERNS`` fields as an array of strings, all empty if the line does not match.

    The first field is anchored to the start of the line, and each later one is the first match after the previous
    field. Atomic groups prevent backtracking, which keeps matching linear even on very long lines.
    """
    first_pattern, *remaining_patterns = FIELD_PATTERNS.values()
    fields_pattern = first_pattern + "".join(
        f"(?>.*?{pattern})" for pattern in remaining_patterns
    )
    return split(
        regexp_replace(line_col, rf"(?s)\A(?:{fields_pattern})?.*", "$1;$2;$3;$4"), ";"
    )


def log_time(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp, or return null if it is malformed or not a valid date and time."""
    day, month, year = _three_numbers(substring_index(text, " ", 1), ".")
    hour, minute, second = _three_numbers(substring_index(text, " ", -1), ":")
    parsed = try_make_timestamp(year, month, day, hour, minute, second, lit("UTC"))
    return when(text.rlike(LOG_TIME_PATTERN), parsed)


def _three_numbers(text: Column, separator: str) -> list[Column]:
    """Parse three delimited integers. Avoids ``split``, which would recompile its regex for every value in every row."""
    return [
        substring_index(substring_index(text, separator, n), separator, -1).try_cast(
            "int"
        )
        for n in (1, 2, 3)
    ]
