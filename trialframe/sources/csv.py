"""CSV output that keeps text exactly as it is.

Null and ``''`` are both written as an empty field; fields holding the
delimiter, a quote or a line break are quoted with ``"`` and inner quotes are
doubled; leading and trailing blanks are kept.  Numbers are written in decimal,
never with an exponent.  Spark writes a folder of part files, each with a header
line, one task per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from trialframe.functions.text import plain_decimal
from trialframe.operators.names import qcol
from trialframe.sources.paths import publish

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header and no index column, replacing ``path``.

    Earlier output stays in place until the new one is complete (see
    :func:`trialframe.sources.paths.publish`).
    """
    cells = [
        plain_decimal(qcol(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else qcol(f.name)
        for f in df.schema.fields
    ]
    publish(df.sparkSession, path, lambda new: df.select(*cells).write.options(**CSV_WRITE_OPTIONS).csv(new))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` with every column as text; empty fields are ``''``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.coalesce(qcol(c), F.lit("")).alias(c) for c in columns])
