"""Blank tests and typed conversion of identifier text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Empty after stripping white space: Unicode white space plus the ASCII
# separators U+001C..U+001F, the characters Python's str.strip() removes.
BLANK_PATTERN = r"(?U)^[\s\x{1C}-\x{1F}]*\z"

# Digits with an optional sign, fraction and exponent; a cast would also take '2d' and 'NaN'.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming; null for null input."""
    return _col(c).rlike(BLANK_PATTERN)


def is_missing_text(c: Column | str) -> Column:
    """True for null or blank text; never null."""
    v = _col(c)
    return v.isNull() | v.rlike(BLANK_PATTERN)


def convert(c: Column | str, data_type: DataType) -> Column:
    """Text as ``data_type``, ignoring blanks around it; null for text that does not convert.

    Only decimal notation counts as a number.
    """
    v = _col(c)
    if isinstance(data_type, StringType):
        return v
    trimmed = F.trim(v)
    converted = trimmed.try_cast(data_type)
    return F.when(trimmed.rlike(NUMBER_PATTERN), converted) if isinstance(data_type, NumericType) else converted


def plain_decimal(c: Column | str) -> Column:
    """A floating-point number in decimal notation with at least one digit after the point, never with an exponent.

    Uses the fewest digits that read back as the same number.  Not-a-number and
    infinities stay words.
    """
    text = _col(c).cast("string")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?(\d\.\d+)E", 1), r"\.|\.?0+$", "")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def cast_like(c: Column | str, data_type: DataType, what: str = "value") -> Column:
    """Convert text to ``data_type``, failing the query on text that does not convert.

    Leading and trailing blanks are ignored, so ``' 2.0 '`` becomes ``2.0``
    for a double.  Null stays null.  Unlike a plain cast with ANSI mode off,
    a bad value is never silently nulled.
    """
    v = _col(c)
    if isinstance(data_type, StringType):
        return v
    converted = convert(v, data_type)
    bad = v.isNotNull() & converted.isNull()
    message = F.concat(
        F.lit(f"cannot convert {what} to {data_type.simpleString()}: '"), v, F.lit("'")
    )
    return F.when(bad, F.raise_error(message).cast(data_type)).otherwise(converted)
