"""SAS version 5 transport files written from a DataFrame.

Rows are encoded in parallel with Spark SQL expressions and written as blocks of
bytes.  Only joining these blocks into one file is sequential; the bytes then stream
from store to store and are never held whole.  The layout is described in
:mod:`trialframe.sources.xpt`.
"""

from __future__ import annotations

import struct
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from trialframe.operators.names import qcol
from trialframe.sources.paths import hadoop_path, scratch_dir
from trialframe.sources.xpt import (
    CHARACTER,
    DESCRIPTOR_HEADER,
    LIBRARY_HEADER,
    MEMBER_HEADER,
    NAMESTR_HEADER,
    NUMERIC,
    OBS_HEADER,
    RECORD,
)

# The format's limits for a text value and for the names of variables and data sets.
MOST_TEXT = 200
MOST_NAME = 8
# Days from 1960-01-01, the first day of SAS dates, to 1970-01-01.
DAYS_TO_1970 = 3653
JOINED_BYTES = 8 << 20


def double_to_ibm(value: Column) -> Column:
    """A double as 8 bytes of big-endian IBM floating point; null is the missing value ``.``.

    Every double in the format's range (about 5e-79 to 7e75) is kept exactly.  Smaller
    ones become 0, larger ones fail.
    """
    size = F.abs(value)
    guess = F.floor(F.log2(size) / 4).cast("int") + 1
    # The logarithm is rounded, so next to a power of 16 the guess can be off by one.
    power = guess + F.when(size * F.pow(F.lit(2.0), -4.0 * guess) >= 1, 1).when(
        size * F.pow(F.lit(2.0), -4.0 * guess) < 1 / 16, -1
    ).otherwise(0)
    fraction = (size * F.pow(F.lit(2.0), 56.0 - 4.0 * power)).cast("long")
    first = F.when(value < 0, 192).otherwise(64) + power
    number = F.concat(F.lpad(F.hex(first.cast("long")), 2, "0"), F.lpad(F.hex(fraction), 14, "0"))
    text = (
        F.when(value.isNull() | F.isnan(value), "2E" + "00" * 7)
        .when(size < 2.0**-260, "00" * 8)
        .when(size >= 2.0**252, F.raise_error(F.lit("number too large for a transport file")).cast("string"))
        .otherwise(number)
    )
    return F.unhex(text)


def _record(text: str, *rest: str) -> bytes:
    return (text.ljust(RECORD - sum(map(len, rest))) + "".join(rest)).encode("ascii")


def _namestr(number: int, name: str, length: int | None, date: bool, position: int) -> bytes:
    """The 140-byte description of one variable; ``length`` is None for a number."""
    shown = (b"DATE", 9) if date else (b"", 0)
    return struct.pack(
        ">hhhh8s40s8shhh2s8shhi52x",
        NUMERIC if length is None else CHARACTER, 0, length or 8, number, name.encode().ljust(8), name.encode().ljust(40),
        shown[0].ljust(8), shown[1], 0, 0, b"", b"".ljust(8), 0, 0, position,
    )


def _headers(member: str, variables: list[tuple[str, int | None, bool]]) -> bytes:
    """All records before the observations."""
    now = time.strftime("%d%b%y:%H:%M:%S", time.gmtime()).upper()
    zeros = "0" * 30
    position, described = 0, b""
    for number, (name, length, date) in enumerate(variables, 1):
        described += _namestr(number, name, length, date, position)
        position += length or 8
    return b"".join([
        _record(LIBRARY_HEADER + zeros), _record("SAS     SAS     SASLIB  9.4", now), _record(now),
        _record(MEMBER_HEADER + "000000000000000001600000000140"), _record(DESCRIPTOR_HEADER + zeros),
        _record(f"SAS     {member:8}SASDATA 9.4", now), _record(now),
        _record(f"{NAMESTR_HEADER}000000{len(variables):04d}" + "0" * 20),
        described, b" " * (-len(described) % RECORD), _record(OBS_HEADER + zeros),
    ])


def write_transport_file(df: DataFrame, path: str, member: str) -> None:
    """Write ``df`` as one transport file ``path`` (new) with the data set ``member``.

    Text is UTF-8 padded with blanks, and each text variable is as wide as its longest
    value.  Numbers are stored as 8 bytes, dates as days since 1960-01-01, null numbers
    and dates as ``.``, null text as blanks.  Fails before anything is written if a text
    value has more than 200 bytes, a name more than 8 characters, or a column another type.
    Row order is free.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    long_names = [n for n in (member, *df.columns) if len(n) > MOST_NAME]
    odd_types = [f.name for f in fields if not isinstance(f.dataType, (StringType, DateType, NumericType))]
    if long_names or odd_types:
        raise ValueError(f"not possible in a transport file: names {long_names}, types of {odd_types}")
    with scratch_dir(spark, "transport") as work:
        df.write.parquet(f"{work}/rows")
        rows = spark.read.schema(df.schema).parquet(f"{work}/rows")
        texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
        sizes = rows.agg(F.count(F.lit(1)), *[F.max(F.octet_length(qcol(c))) for c in texts]).first()
        widths = {c: max(1, n or 0) for c, n in zip(texts, sizes[1:], strict=True)}
        too_long = {c: n for c, n in widths.items() if n > MOST_TEXT}
        if too_long:
            raise ValueError(f"text longer than {MOST_TEXT} bytes, the limit of a transport file: {too_long}")

        cells, variables = [], []
        for f in fields:
            c, date = qcol(f.name), isinstance(f.dataType, DateType)
            variables.append((f.name, widths.get(f.name), date))
            if f.name in widths:
                text = F.coalesce(c, F.lit("")).cast("binary")
                cells.append(F.rpad(text, F.lit(widths[f.name]), F.lit(bytearray(b" "))))
            else:
                number = F.unix_date(c) + DAYS_TO_1970 if date else c
                cells.append(double_to_ibm(number.cast("double")))
        width = sum(length or 8 for _, length, _ in variables)

        # Neighbouring rows of a stored file make a block; each becomes one file of one line.
        place = F.monotonically_increasing_id()
        blocks = (
            rows.select(F.concat(*cells).cast("string").alias("row"), place.alias("place"))
            .groupBy(
                F.shiftright("place", 33).alias("part"),
                F.floor(F.col("place").bitwiseAND((1 << 33) - 1) / max(1, JOINED_BYTES // width)).alias("block"),
            )
            .agg(F.array_join(F.collect_list("row"), "").alias("value"))
        )
        blocks.write.partitionBy("part", "block").text(f"{work}/blocks")
        padding = b" " * (-(sizes[0] * width) % RECORD)
        _join(spark, f"{work}/blocks", path, _headers(member, variables), padding)


def _join(spark: SparkSession, folder: str, path: str, before: bytes, after: bytes) -> None:
    """Write ``before``, the lines in the files of ``folder`` and ``after`` to ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    store, place = hadoop_path(spark, folder)
    target, new = hadoop_path(spark, path)
    out = target.create(new, False)
    try:
        out.write(before)
        files = store.listFiles(place, True)
        while files.hasNext():
            found = files.next()
            if found.getPath().getName().startswith("part-"):
                lines = store.open(found.getPath())
                # The line break at the end is not part of the block.
                hadoop.io.IOUtils.copyBytes(hadoop.util.LimitInputStream(lines, found.getLen() - 1), out, 1 << 20, False)
                lines.close()
        out.write(after)
    finally:
        out.close()
