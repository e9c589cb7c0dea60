"""Column helpers shared by the normalisers: all built-in Spark expressions.

Each helper returns a ``Column`` so it stays inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude that fits each fixed-point column of the typed tables.
MONEY = (10, 2)
BALANCE = (15, 2)
APR = (5, 2)
COORDINATE = (10, 7)

# ISO-8601 date, optionally followed by a time and a zone ('Z' or +hh:mm).
_ISO_DATETIME = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"
# A plain decimal number as text: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_path(c: Column | str) -> Column:
    """Join a category path with ', ': null elements are skipped, an empty
    list gives '' and a null list stays null."""
    return F.array_join(_col(c), ", ")


def fixed_point(c: Column | str, spec: tuple[int, int] = MONEY) -> Column:
    """Null-preserving conversion of a number to decimal(p, s).

    A double converts through its shortest round-tripping decimal text and is
    rounded half-up (2.675 gives 2.68, -2.665 gives -2.67); a value beyond the
    column's range becomes null.
    """
    p, s = spec
    return _col(c).try_cast(f"decimal({p},{s})")


def fixed_point_text(c: Column | str, spec: tuple[int, int] = MONEY) -> Column:
    """Decimal text to decimal(p, s), half-up; anything that is not a plain
    decimal number (such as 'n/a' or '1e3') gives null."""
    col = _col(c)
    return F.when(col.rlike(_PLAIN_DECIMAL), fixed_point(col, spec))


def out_of_range(raw: Column | str, spec: tuple[int, int] = MONEY) -> Column:
    """True when a non-null number does not fit decimal(p, s) after rounding."""
    raw_col = _col(raw)
    return raw_col.isNotNull() & fixed_point(raw_col, spec).isNull()


def whole_number(c: Column | str) -> Column:
    """Truncate a day count delivered as a number such as 731.0 to an int."""
    return _col(c).try_cast("int")


def iso_date(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' text to a date; other text gives null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def utc_wall_time(c: Column | str) -> Column:
    """Parse ISO datetime text to UTC wall time truncated to whole seconds.

    'Z' means UTC and an offset such as -05:00 is applied; text that is not an
    ISO datetime gives null.  The result does not depend on the session zone.
    """
    col = _col(c)
    instant = col.try_cast("timestamp")
    session_wall = F.date_trunc("second", instant).cast("timestamp_ntz")
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), session_wall)
    return F.when(col.rlike(_ISO_DATETIME), utc)


def stamp_time(stamp: Column | str) -> Column:
    """A 14-digit fetch stamp yyyyMMddHHmmss, read as a UTC instant."""
    wall = F.try_to_timestamp(_col(stamp), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def iso_date_text(c: Column | str) -> Column:
    """Render a date as yyyy-MM-dd text; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_datetime_text(c: Column | str) -> Column:
    """Render a UTC wall time as ISO-8601 text ending in 'Z'; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def amount_direction(amount: Column | str) -> Column:
    """'OUTFLOW' for a negative amount, 'INFLOW' otherwise (zero included);
    null when the amount is null."""
    a = _col(amount)
    return F.when(a < 0, F.lit("OUTFLOW")).when(a.isNotNull(), F.lit("INFLOW"))


def text_or_default(value: Column, present: Column, default: str = "") -> Column:
    """An absent key takes ``default``; an explicit null stays null."""
    return F.when(present, value).otherwise(F.lit(default))
