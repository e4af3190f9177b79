"""Column expressions used by the study derivations.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from trialframe.functions.codes import (
    bin_values,
    case_select,
    map_codes,
    map_codes_default,
    yn_flag,
)
from trialframe.functions.dates import days_to_timestamp, parse_iso_date
from trialframe.functions.text import cast_like, is_blank, is_missing_text

__all__ = [
    "bin_values",
    "case_select",
    "cast_like",
    "days_to_timestamp",
    "is_blank",
    "is_missing_text",
    "map_codes",
    "map_codes_default",
    "parse_iso_date",
    "yn_flag",
]
