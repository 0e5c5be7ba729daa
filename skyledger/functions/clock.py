"""Helpers for flight times, stored as integer seconds since midnight with no 24-hour wraparound."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_extract, when

from skyledger.functions.arithmetic import truncating_div
from skyledger.functions.columns import ColumnOrName, to_column

MINUTE = 60
HOUR = 3600
DAY = 86400

CLOCK_PATTERN = r"\A([0-9]{1,3}):([0-5][0-9]):([0-5][0-9])\z"


def format_clock(seconds: ColumnOrName) -> Column:
    """Format seconds as [-]HH:MM:SS without wrapping at 24 hours; null input returns null."""
    seconds = to_column(seconds)
    formatted = format_string(
        "%s%02d:%02d:%02d",
        when(seconds < 0, "-").otherwise(""),
        F.abs(truncating_div(seconds, HOUR)),
        F.abs(truncating_div(seconds % HOUR, MINUTE)),
        F.abs(seconds % MINUTE),
    )
    return when(seconds.isNotNull(), formatted)


def parse_clock(text: ColumnOrName) -> Column:
    """Parse H:MM:SS (up to three hour digits) into seconds; malformed input returns null."""
    text = to_column(text)
    hours, minutes, seconds = (
        regexp_extract(text, CLOCK_PATTERN, group).cast("bigint") for group in (1, 2, 3)
    )
    return when(text.rlike(CLOCK_PATTERN), hours * HOUR + minutes * MINUTE + seconds)


def flight_duration_seconds(distance: ColumnOrName, speed: ColumnOrName) -> Column:
    """Return the seconds to fly `distance` miles at a positive `speed`, rounded half away from zero."""
    distance = to_column(distance).cast("bigint")
    speed = to_column(speed).cast("bigint")
    rounding_offset = when(distance < 0, -speed).otherwise(speed)
    return truncating_div(distance * (2 * HOUR) + rounding_offset, speed * 2)
