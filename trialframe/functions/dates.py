"""ISO 8601 date handling.

Collected dates arrive as text: full dates, dates with a time, partial dates
(``2014-03``, ``2014``), blanks and free words.  Analysis dates keep only
values that name a full, real calendar day; everything else becomes null.
Each value is judged on its own, never by the format of other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date, optionally followed by 'T' and a time.  (?s) lets the time part
# hold line breaks and \z anchors at the true end of the text.
FULL_DATE_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2})(T.*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Text to ``date``: the first ten characters of ``YYYY-MM-DD[T...]``.

    Null for anything else: blank, partial or unpadded dates, words and
    impossible days such as ``2015-02-30``.  Never raises.
    """
    day = F.regexp_extract(_col(c), FULL_DATE_PATTERN, 1)
    return F.when(day != "", day.try_cast("date"))


def days_to_timestamp(days: Column | str) -> Column:
    """Fractional days since 1970-01-01 to a UTC timestamp, rounded to the second."""
    return F.timestamp_seconds(F.round(_col(days) * F.lit(86400.0)).cast("long"))


def iso_date_sql(column: str) -> str:
    """The same rule as :func:`parse_iso_date`, as a DuckDB SQL expression."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?', 's') "
        f"THEN try_cast(substr({column}, 1, 10) AS DATE) END"
    )
