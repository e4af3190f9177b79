"""SAS version 5 transport (XPORT) files decoded with Spark SQL expressions.

Input is a table of whole files, ``file_name`` and ``content`` (binary), such
as a transfer stored as Parquet or ``spark.read.format("binaryFile")``.  The
header is parsed once per file with array functions.  The file is then cut into
blocks of whole observations, which are spread over the cluster: observations
are generated with ``explode`` and every value is cut from its block by offset,
so one large file keeps many tasks busy.  No Python runs per row.

Layout (SAS technical paper TS-140): 80-byte records.  Records 1-3 are the
library header, 4-7 the member header (record 6 carries the data set name),
8 the NAMESTR header with the number of variables, then one 140-byte NAMESTR
per variable padded to whole records, an OBS header record, and the
observations back to back, blank-padded to a whole record.  Numbers are IBM
hexadecimal floating point, big-endian, 2 to 8 bytes; a first byte of ``.``,
``_`` or ``A``-``Z`` followed by zero bytes is a missing value.  Each file
must hold one data set; a file with a second member is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.sources.paths import hadoop_path

RECORD = 80
NAMESTR_SIZE = 140
# Observations are dealt to tasks in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
# Up to this many file names are sent to every task to leave out unreadable files.
MOST_FILES = 100_000

# Header record prefixes of the version 5 transport layout (TS-140).
LIBRARY_HEADER = "HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"
MEMBER_HEADER = "HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
DESCRIPTOR_HEADER = "HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!"
NAMESTR_HEADER = "HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
OBS_HEADER = "HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"

NUMERIC = 1
CHARACTER = 2

# First bytes that, followed by zero bytes, code a missing number: '.', '_', 'A'..'Z'.
MISSING_FIRST_BYTES = [0x2E, 0x5F] + list(range(0x41, 0x5B))

REASON_ALIGNMENT = "length is not a whole number of 80-byte records"
REASON_HEADER = "headers are not the version 5 transport layout"
REASON_TEXT = "text is not valid UTF-8"
REASON_MEMBERS = "file holds more than one data set"


def upper(name: Column) -> Column:
    """A variable or data set name in upper case; such names are ASCII."""
    return F.translate(name, ascii_lowercase, ascii_uppercase)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _bytes(content: Column, offset, length) -> Column:
    """``length`` bytes of ``content`` starting at 0-based ``offset``."""
    return content.substr(_lit(offset) + 1, _lit(length))


def _ascii(content: Column, offset, length) -> Column:
    return _bytes(content, offset, length).cast("string")


def _uint(content: Column, offset, length) -> Column:
    """Big-endian unsigned integer of ``length`` bytes."""
    return F.conv(F.hex(_bytes(content, offset, length)), 16, 10).cast("long")


def _indices(n: Column) -> Column:
    """``[0, n)`` as an int array; empty for ``n <= 0`` or null."""
    return F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def ibm_to_double(raw: Column) -> Column:
    """Decode big-endian IBM floating point of 1-8 bytes (zero-padded to 8)."""
    h = F.rpad(F.hex(raw), 16, "0")
    first = F.conv(F.substring(h, 1, 2), 16, 10).cast("int")
    fraction = F.conv(F.substring(h, 3, 14), 16, 10).cast("long")
    missing = (fraction == 0) & first.isin(MISSING_FIRST_BYTES)
    sign = F.when(first >= 128, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = (first % 128 - 64) * 4 - 56
    value = sign * fraction.cast("double") * F.pow(F.lit(2.0), exponent.cast("double"))
    return F.when(~missing, value)


def rtrim_blank_bytes(raw: Column) -> Column:
    """Binary with trailing 0x20 bytes removed (pairs of hex digits stay aligned)."""
    return F.unhex(F.regexp_replace(F.hex(raw), "(20)+$", ""))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions referenced inside higher-order-function lambdas are
    re-evaluated for every element, and the optimizer may inline a computed
    column into a lambda; binding it through a one-element ``transform``
    keeps each file's layout computed once.
    """
    return F.transform(F.array(value), body)[0]


def _header(c: Column) -> Column:
    size = F.length(c)
    headers = (
        (size >= 10 * RECORD)
        & (_ascii(c, 0, 48) == LIBRARY_HEADER)
        & (_ascii(c, 3 * RECORD, 48) == MEMBER_HEADER)
        & (_ascii(c, 3 * RECORD + 74, 4) == F.lit("0140"))
        & (_ascii(c, 4 * RECORD, 48) == DESCRIPTOR_HEADER)
        & (_ascii(c, 7 * RECORD, 48) == NAMESTR_HEADER)
    )
    n_vars = F.when(headers, _ascii(c, 7 * RECORD + 54, 4).try_cast("int"))
    obs_pos = 8 * RECORD + F.floor((n_vars * NAMESTR_SIZE + RECORD - 1) / RECORD).cast("int") * RECORD
    obs_ok = F.coalesce(headers & (n_vars >= 0) & (size >= obs_pos + RECORD), F.lit(False))
    obs_ok = obs_ok & F.coalesce(_ascii(c, obs_pos, 48) == OBS_HEADER, F.lit(False))
    # A second member header after the first OBS header means a second data set.
    data_area = c.substr(obs_pos + RECORD + 1, size).cast("string")
    single = ~F.coalesce(data_area.contains(MEMBER_HEADER), F.lit(False))
    return F.struct(
        size.alias("size"),
        ((size % RECORD) == 0).alias("aligned"),
        headers.alias("headers"),
        n_vars.alias("n_vars"),
        obs_ok.alias("obs_ok"),
        single.alias("single"),
        F.when(headers, upper(F.rtrim(_ascii(c, 5 * RECORD + 8, 8)))).alias("member"),
        (obs_pos + RECORD).alias("data_start"),
    )


def _namestr(c: Column, i: Column) -> Column:
    base = 8 * RECORD + i * NAMESTR_SIZE
    return F.struct(
        F.rtrim(_ascii(c, base + 8, 8)).alias("name"),
        _uint(c, base, 2).cast("int").alias("type"),
        _uint(c, base + 4, 2).cast("int").alias("length"),
        _uint(c, base + 84, 4).cast("int").alias("position"),
        F.rtrim(_ascii(c, base + 16, 40)).alias("label"),
        _uint(c, base + 6, 2).cast("int").alias("varnum"),
    )


def _trailing_blank_rows(c: Column, data_start: Column, width: Column, n_min: Column, n_max: Column) -> Column:
    """How many rows at the end, from row ``n_min`` on, are nothing but blanks."""
    tail = F.when(n_max > n_min, F.reverse(F.sequence(n_min, n_max - 1))).otherwise(F.array().cast("array<int>"))
    blank = F.repeat(F.lit("20"), width)

    def step(acc: Column, k: Column) -> Column:
        still = acc["run"] & (F.hex(_bytes(c, data_start + k * width, width)) == blank)
        return F.struct(still.alias("run"), (acc["n"] + F.when(still, 1).otherwise(0)).alias("n"))

    return F.aggregate(tail, F.struct(F.lit(True).alias("run"), F.lit(0).alias("n")), step)["n"]


def _layout(c: Column, h: Column) -> Column:
    vars_ = F.when(h["obs_ok"], F.transform(_indices(h["n_vars"]), lambda i: _namestr(c, i)))

    def finish(v: Column) -> Column:
        width = F.aggregate(v, F.lit(0), lambda acc, x: acc + x["length"])
        data_len = h["size"] - h["data_start"]
        n_max = F.when(width > 0, F.floor(data_len / width).cast("int")).otherwise(F.lit(0))
        n_min = F.greatest(F.lit(0), F.ceil((data_len - (RECORD - 1)) / width).cast("int"))
        valid = h["aligned"] & h["obs_ok"] & h["single"]

        def count(w: Column) -> Column:
            return n_max - _trailing_blank_rows(c, h["data_start"], w, n_min, n_max)

        return F.struct(
            valid.alias("valid"),
            F.when(~h["aligned"], F.lit(REASON_ALIGNMENT))
            .when(~h["obs_ok"], F.lit(REASON_HEADER))
            .when(~h["single"], F.lit(REASON_MEMBERS))
            .alias("reason"),
            h["member"].alias("member"),
            F.when(h["obs_ok"], h["n_vars"]).alias("n_vars"),
            v.alias("vars"),
            F.when(h["obs_ok"], width).alias("width"),
            F.when(h["obs_ok"], h["data_start"]).alias("data_start"),
            F.when(valid, let(width, count)).alias("n_obs"),
        )

    return let(vars_, finish)


def with_layout(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``xpt``, a struct describing each file's layout, without reading its rows.

    Fields: ``valid`` (layout readable), ``reason`` (why not), ``member``,
    ``n_vars``, ``vars`` (name, type, length, position, label, varnum),
    ``width``, ``data_start`` and ``n_obs``.  Trailing rows made only of the
    blank padding of the last record are not observations.

    The struct is the output of a generator, which Spark evaluates once per file
    however often later steps refer to it.
    """
    layout = let(F.col(content), lambda c: let(_header(c), lambda h: _layout(c, h)))
    return files.select("*", F.explode(F.array(layout)).alias("xpt"))


def in_blocks(
    laid: DataFrame, file_col: str = "file_name", content: str = "content", block_bytes: int | None = None
) -> DataFrame:
    """``file_name, xpt, first, rows, data``: the files of ``laid`` in blocks of whole observations.

    ``laid`` comes from :func:`with_layout`.  ``data`` holds observations ``first``
    to ``first + rows - 1`` of the file.  A file without observations, or one that
    cannot be read, has one empty block, so every file keeps its layout.  Blocks
    are dealt out by file and position, so a large file is not left to one task.
    """
    n = F.when(F.col("xpt.valid"), F.col("xpt.n_obs")).otherwise(F.lit(0))
    per_block = F.greatest(F.lit(1), F.floor(F.lit(block_bytes or BLOCK_BYTES) / F.greatest("xpt.width", F.lit(1))).cast("int"))
    sized = laid.select(
        F.col(file_col).alias("file_name"), F.col(content).alias("_content"), "xpt", n.alias("_n"),
        F.coalesce(per_block, F.lit(1)).alias("_per"),
    )
    last = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.col("_per")).cast("int")) - 1
    first = F.col("_block") * F.col("_per")
    rows = F.least(F.col("_per"), F.col("_n") - first)
    data = _bytes(F.col("_content"), F.col("xpt.data_start") + first * F.col("xpt.width"), rows * F.col("xpt.width"))
    return (
        sized.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_block"))
        .select("file_name", "xpt", first.alias("first"), rows.alias("rows"), data.alias("data"))
        .repartition("file_name", "first")
    )


def text_is_valid() -> Column:
    """True when every character value of a block (see :func:`in_blocks`) is valid UTF-8.

    One pass over all (observation, text variable) pairs, with the offsets and the
    bytes bound once per block: reading a binary column from a row copies it, so
    lambdas never read ``data`` directly.
    """

    def check(c: Column, L: Column) -> Column:
        n_text = F.size(L["text"])

        def valid(i: Column) -> Column:
            v = L["text"][i % n_text]
            start = F.floor(i / n_text).cast("int") * L["width"] + v["position"]
            return F.is_valid_utf8(_bytes(c, start, v["length"]).cast("string"))

        return F.forall(_indices(L["n"] * n_text), valid)

    text_vars = F.transform(
        F.filter(F.col("xpt.vars"), lambda v: v["type"] == CHARACTER),
        lambda v: F.struct(v["position"].alias("position"), v["length"].alias("length")),
    )
    compact = F.struct(F.col("xpt.width").alias("width"), F.col("rows").alias("n"), text_vars.alias("text"))
    return (F.col("rows") == 0) | let(F.col("data"), lambda c: let(compact, lambda L: check(c, L)))


def is_utf8(text: str) -> bool:
    """Whether ``text`` names UTF-8, the only text that is checked before it is read."""
    return text.lower().replace("_", "-") in ("utf-8", "utf8")


def signature(variables: Sequence[tuple[str, str]]) -> str:
    """Sorted ``name:type`` list for matching a file's variables."""
    code = {"num": NUMERIC, "char": CHARACTER}
    return ",".join(sorted(f"{n}:{code[k]}" for n, k in variables))


def file_signature() -> Column:
    return F.array_join(
        F.array_sort(
            F.transform(F.col("xpt.vars"), lambda v: F.concat(v["name"], F.lit(":"), v["type"].cast("string")))
        ),
        ",",
    )


def _var(name: str) -> Column:
    return F.get(F.filter(F.col("xpt.vars"), lambda v: upper(v["name"]) == F.lit(name.upper())), 0)


def decode_value(raw: Column, var_type: Column, kind: str, text: str) -> Column:
    """One stored value ``raw`` of a variable of NAMESTR type ``var_type``."""
    if kind == "num":
        return F.when(var_type == NUMERIC, ibm_to_double(raw))
    if text == "bytes":
        return F.when(var_type == CHARACTER, rtrim_blank_bytes(raw))
    if is_utf8(text):
        as_text = F.rtrim(raw.cast("string"))
    else:
        as_text = F.rtrim(F.decode(raw, text))
    if kind == "any":
        return F.when(var_type == CHARACTER, as_text).otherwise(ibm_to_double(raw).cast("string"))
    return F.when(var_type == CHARACTER, as_text)


def observations(
    blocks: DataFrame,
    variables: Sequence[tuple[str, str]],
    text: str = "utf-8",
    row_col: str = "obs",
) -> DataFrame:
    """One row per observation: ``file_name``, its 0-based ``row_col``, then ``variables``.

    ``blocks`` comes from :func:`in_blocks`.  ``variables`` are ``(name, kind)``
    with kind ``'num'`` (double), ``'char'`` (text) or ``'any'`` (text, numbers
    rendered); names match in either case.  ``text='utf-8'`` returns trimmed
    strings; ``text='bytes'`` returns trimmed raw bytes; another character set
    Spark's ``decode`` supports (such as ``'ISO-8859-1'`` for legacy
    single-byte files) decodes with it.  A variable the file lacks is null.

    Offsets, lengths and types are resolved once per block into plain columns;
    after the ``explode`` each value is a fixed-offset cut of ``data`` computed in
    generated code, so the bytes are read in place rather than copied per
    observation.
    """
    per_block = [F.col("file_name"), F.col("first"), F.col("rows"), F.col("data"), F.col("xpt.width").alias("_width")]
    for i, (name, _) in enumerate(variables):
        v = _var(name)
        per_block += [v["position"].alias(f"_p{i}"), v["length"].alias(f"_l{i}"), v["type"].alias(f"_t{i}")]
    exploded = blocks.select(*per_block).select("*", F.explode(_indices(F.col("rows"))).alias("_row"))
    base = F.col("_row") * F.col("_width")
    cols = [F.col("file_name"), (F.col("first") + F.col("_row")).cast("long").alias(row_col)]
    for i, (name, kind) in enumerate(variables):
        raw = _bytes(F.col("data"), base + F.col(f"_p{i}"), F.col(f"_l{i}"))
        cols.append(decode_value(raw, F.col(f"_t{i}"), kind, text).alias(name))
    return exploded.select(*cols)


def scan(
    files: DataFrame,
    variables: Sequence[tuple[str, str]],
    text: str = "utf-8",
    file_col: str = "file_name",
    content: str = "content",
) -> DataFrame:
    """Observations of the readable files whose variables are exactly ``variables``.

    Files with another layout, cut short, or (for ``text='utf-8'``) holding
    text that is not valid UTF-8 give no rows and no error.
    """
    laid = with_layout(files.select(file_col, content), content)
    blocks = in_blocks(laid.where(F.col("xpt.valid") & (file_signature() == F.lit(signature(variables)))), file_col, content)
    if is_utf8(text):
        # One name per file at most.
        few = files.select(file_col).limit(MOST_FILES + 1).count() <= MOST_FILES
        blocks = _with_valid_text(blocks, few)
    return observations(blocks, variables, text)


def _with_valid_text(blocks: DataFrame, few: bool) -> DataFrame:
    """The blocks of files that hold only valid UTF-8; ``few`` says that the file names fit into every task."""
    checked = blocks.groupBy("file_name").agg(F.bool_and(text_is_valid()).alias("ok"))
    broken = checked.where("NOT ok").select("file_name")
    return blocks.join(F.broadcast(broken) if few else broken, "file_name", "left_anti")


def _cut(records: Iterable[tuple[int, bytes]], start: int, end: int, size: int) -> Iterator[tuple[int, int, bytes]]:
    """``block, at, part``: what neighbouring records hold of each block of ``size`` bytes from ``start`` to ``end``."""
    block, at, held = -1, 0, []
    for position, record in records:
        low, high = max(position, start), min(position + len(record), end)
        while low < high:
            found = (low - start) // size
            upto = min(high, start + (found + 1) * size)
            if found != block:
                if held:
                    yield block, at, b"".join(held)
                block, at, held = found, low, []
            held.append(record[low - position : upto - position])
            low = upto
    if held:
        yield block, at, b"".join(held)


def scan_file(
    spark: SparkSession, path: str, variables: Sequence[tuple[str, str]], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Observations of the single transport file ``path``, whatever its size, by the rules of :func:`scan`.

    Many tasks read a part of the file each, so it is never held whole.  The file must
    hold one data set; one with other headers or cut short is an error.
    """
    store, place = hadoop_path(spark, path)
    size = store.getFileStatus(place).getLen()
    if size % RECORD:
        raise ValueError(f"{path}: {REASON_ALIGNMENT}")
    stream = store.open(place)
    try:
        head = bytes(stream.readNBytes(8 * RECORD))
        described = int(head[7 * RECORD + 54 : 7 * RECORD + 58] or 0) * NAMESTR_SIZE
        head += bytes(stream.readNBytes(described + -described % RECORD + RECORD))
        laid = with_layout(spark.createDataFrame([(path, head)], "file_name string, content binary")).drop("content")
        layout = laid.select("xpt.valid", "xpt.reason", "xpt.width", "xpt.data_start").first()
        if not layout["valid"]:
            raise ValueError(f"{path}: {layout['reason']}")
        width, start = layout["width"], layout["data_start"]
        # Rows of blanks within the last record are padding.
        n, sure = (size - start) // width, max(0, -((start + RECORD - 1 - size) // width))
        stream.seek(start + sure * width)
        n = sure + -(-len(bytes(stream.readNBytes((n - sure) * width)).rstrip(b" ")) // width)
    finally:
        stream.close()

    # The file is read in pieces of equal size, as large as its number of records allows.
    records = size // RECORD
    piece = RECORD * max(k for k in range(1, BLOCK_BYTES // RECORD) if records % k == 0)
    per_block = max(1, block_bytes // width)
    parts = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={"fixedlengthinputformat.record.length": str(piece)},
    ).mapPartitions(lambda found: _cut(found, start, start + n * width, per_block * width))
    in_order = F.sort_array(F.collect_list(F.struct("at", "part")))
    first = F.col("block") * per_block
    blocks = (
        spark.createDataFrame(parts, "block long, at long, part binary", verifySchema=False)
        .groupBy("block")
        .agg(F.array_join(F.transform(in_order, lambda p: p["part"].cast("string")), "").cast("binary").alias("data"))
        .crossJoin(F.broadcast(laid.where(file_signature() == F.lit(signature(variables)))))
        .select("file_name", "xpt", first.alias("first"), F.least(F.lit(per_block), n - first).cast("int").alias("rows"), "data")
    )
    return observations(_with_valid_text(blocks, few=True), variables)


def read_transport_files(spark: SparkSession, path: str) -> DataFrame:
    """Transport files under ``path`` (a folder or glob) as ``file_name, content, size_bytes``.

    Each file is read whole into one row, as Spark's binary-file source does,
    so a single file must stay below 2 GiB; :func:`scan_file` reads larger ones.
    """
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file_name"), "content", F.col("length").alias("size_bytes")
    )
