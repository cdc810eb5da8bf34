"""Scalar column functions.

Every function here takes and returns a ``Column`` built from native Spark
expressions, so it stays inside whole-stage code generation. Times are epoch
seconds in UTC; day and hour arithmetic is done on those integers so results
do not depend on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number as text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Unicode white space at either end of a text (tabs and no-break spaces included).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_of_day(day) -> int:
    """UTC midnight of a date (``'2025-03-01'``, ``'2025-3-1'``, ``date`` or ``datetime``) in epoch seconds."""
    if isinstance(day, _dt.datetime):
        day = day.date()
    if isinstance(day, str):
        y, m, d = (int(p) for p in day.strip().split("-"))
        day = _dt.date(y, m, d)
    return calendar.timegm(day.timetuple())


def as_date(day) -> _dt.date:
    """Normalise a date parameter to ``datetime.date``."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    y, m, d = (int(p) for p in str(day).strip().split("-"))
    return _dt.date(y, m, d)


def to_epoch(c) -> Column:
    """Date text such as ``2025-03-3`` (unpadded allowed) to UTC epoch seconds of its midnight."""
    return F.unix_date(F.to_date(_col(c), "yyyy-M-d")).cast("long") * SECONDS_PER_DAY


def from_epoch(c) -> Column:
    """Epoch seconds to a timestamp (an instant, shown in UTC by a UTC session)."""
    return F.timestamp_seconds(_col(c))


def floor_epoch(c, seconds: int) -> Column:
    """Floor epoch seconds to a multiple of ``seconds`` counted from 1970-01-01 00:00 UTC."""
    c = _col(c)
    return c - F.pmod(c, F.lit(int(seconds)))


def utc_date(c) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date((floor_epoch(c, SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return (F.pmod(_col(c), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def bucket_start(c, minutes: int) -> Column:
    """Start of the fixed ``minutes`` bucket holding epoch seconds, as a timestamp."""
    return F.timestamp_seconds(floor_epoch(c, int(minutes) * 60))


def event_date(c) -> Column:
    """UTC calendar day of a timestamp column."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


# Resolution names of the timeline and their length in minutes.
RESOLUTIONS = {"15min": 15, "30min": 30, "1H": 60, "1h": 60, "60min": 60}


def floor_time(c, resolution) -> Column:
    """Floor epoch seconds to ``'15min'``, ``'30min'`` or ``'1H'`` (or a number of minutes), as a timestamp."""
    minutes = RESOLUTIONS[resolution] if isinstance(resolution, str) else int(resolution)
    return bucket_start(c, minutes)


def parse_yyyymmdd(c, fail: bool = True) -> Column:
    """An eight-digit day number such as 20250301 to a date.

    With ``fail`` a number that is not a real calendar day stops the job with an
    error naming it; otherwise it becomes null.
    """
    text = _col(c).cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    valid = parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == text)
    if not fail:
        return F.when(valid, parsed)
    return F.when(_col(c).isNull(), F.lit(None).cast("date")).when(valid, parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a valid day number: "), text)).cast("date")
    )


def pair_label(a, b) -> Column:
    """``a (b)``; null when either part is null."""
    return F.concat(_col(a), F.lit(" ("), _col(b), F.lit(")"))


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c).cast("string"), EDGE_SPACE_PATTERN, "")


def normalize_code(c) -> Column:
    """Text with white space stripped at both ends and upper-cased; null stays null."""
    return F.upper(strip_space(c))


def to_number(c) -> Column:
    """Lenient decimal parse: the stripped text when it is a decimal number, else null."""
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_whole(c, type_name: str = "bigint") -> Column:
    """Whole number from text: integer text, or decimal text with no fraction; else null."""
    text = strip_space(c)
    as_double = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
        .when(as_double == F.floor(as_double), as_double.try_cast(type_name))
    )


def clamp_non_negative(c) -> Column:
    """``max(0, x)`` where a missing or NaN value also becomes 0."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c) | (c < 0), F.lit(0.0)).otherwise(c.cast("double"))


def per_seat(level, seats) -> Column:
    """Mean level divided by mean seats; null on a zero divisor."""
    return F.try_divide(_col(level), _col(seats))


def is_finite_positive(c) -> Column:
    """True when the value is present, finite and above zero."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def noise_radius(level) -> Column:
    """Map circle radius for a mean level: ``(level - 50) * 15``."""
    return (_col(level) - 50) * 15


def round_half_even(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves to even, as numpy does on the scaled double."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def round2(c) -> Column:
    """Two decimals, halves to even."""
    return round_half_even(c, 2)


def truncate_int(c) -> Column:
    """Truncate toward zero."""
    return _col(c).cast("long")


def format_label(template: str, *cols) -> Column:
    """Text from values with a ``printf`` template such as ``'%s (%d)'``."""
    return F.format_string(template, *[_col(c) for c in cols])


def label_prefix(c) -> Column:
    """The text before the first `` (``."""
    return F.substring_index(_col(c), " (", 1)


def data_status(matched) -> Column:
    """Map colour: ``red`` with data, ``gray`` without."""
    return F.when(_col(matched), F.lit("red")).otherwise(F.lit("gray"))
