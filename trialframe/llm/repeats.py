"""Exact removal of long strings that repeat across a corpus, by prefix-free parsing.

Every text is cut into phrases where a rolling hash triggers: the smallest
40-byte hash within each 100-byte string is its trigger, so a trigger depends
on nothing but the string itself, and equal strings lie at the same place of
equally triggered phrases.  A phrase is the run of string starts that share a
trigger, together with all bytes those strings cover.

The dictionary keeps each distinct phrase once, with its first place in corpus
order.  Every later occurrence of a phrase is a repeat as a whole, however often
the text was copied.  Only dictionary phrases that share a trigger with another
phrase can hold strings in common; the suffixes of those phrases alone are
brought into order.  They are ordered by a hash of their first 100 bytes, which
puts equal strings side by side just as an alphabetical suffix array does but
spreads evenly over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.tables import one_row_per_id, read_table, stored, workspace
from trialframe.llm.text import _CODES, mix, pieces, signed, text_buffer

LENGTH = 100
# Each byte takes about 100 bytes of working memory while it is hashed.
HASHED_BYTES = 1 << 20
# Longer triggers are shared by chance less often, which leaves fewer suffixes to order,
# but cut texts into more phrases.
TRIGGER = 40


def _pair(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of strings made of two shorter ones, the second ``gap`` bytes after the first."""
    n = min(len(left), len(right) - gap)
    if n <= 0:
        return np.zeros(0, np.uint64)
    x = left[:n] * np.uint64(0x9E3779B97F4A7C15) + right[gap : gap + n]
    return x ^ (x >> np.uint64(29))


def rolling_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``TRIGGER``-byte and ``LENGTH``-byte strings at every place."""
    h = {1: _CODES[:256][data]}
    for k in (1, 2, 4, 8, 16, 32):
        h[2 * k] = _pair(h[k], h[k], k)
        if k not in (4, 8, 32):
            del h[k]
    trigger = _pair(h[32], h[8], 32)
    return trigger, _pair(_pair(h[64], h[32], 64), h[4], 96)


def _window_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _starts(offsets: np.ndarray) -> np.ndarray:
    """Places where a ``LENGTH``-byte string of one text starts."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    first = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(offsets[:-1] - first, counts)


def _grouped(keys: list[np.ndarray], ids: pa.Array, rows: np.ndarray, at: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
    """Rows of equal keys combined: the keys, one place and a list of the other places;
    and which row stands for each group."""
    order = np.argsort(keys[-1], kind="stable")
    last = keys[-1][order]
    new = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
    sizes = np.diff(np.append(new, len(last)))
    other = np.ones(len(last), bool)
    other[new] = False
    # A list of the other places, null where there is none.
    offsets = pa.array(np.cumsum([0, *(sizes - 1)]).astype(np.int32), mask=np.append(sizes == 1, False))
    spare = order[other]
    places = pa.StructArray.from_arrays(
        [ids.take(pa.array(rows[spare])), pa.array(at[spare], pa.int32())], names=["id", "at"]
    )
    one = order[new]
    return [
        *[pa.array(signed(k[one])) for k in keys],
        ids.take(pa.array(rows[one])),
        pa.array(at[one], pa.int32()),
        pa.ListArray.from_arrays(offsets, places),
    ], one


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", HASHED_BYTES):
        data, offsets = text_buffer(batch.column("text"))
        starts = _starts(offsets)
        if not len(starts):
            continue
        trigger, string = rolling_hashes(data)
        trigger = mix(trigger)
        least = _window_least(trigger, LENGTH - TRIGGER + 1)[starts]
        # A phrase ends where its trigger drops out, even if an equal trigger follows.
        ends = (least[1:] != least[:-1]) | (trigger[starts[:-1]] == least[:-1]) | (np.diff(starts) != 1)
        new = np.flatnonzero(np.concatenate([[True], ends]))
        sizes = np.diff(np.append(new, len(starts)))
        place = (np.arange(len(starts)) - np.repeat(new, sizes)).astype(np.uint64)
        phrase = np.add.reduceat(mix(string[starts] + place * np.uint64(0xD6E8FEB86659FD93)), new)
        begin = starts[new]
        row = np.searchsorted(offsets, begin, side="right") - 1
        columns, one = _grouped([least[new], phrase], batch.column("id"), row, begin - offsets[row])
        columns.append(pa.array(sizes[one], pa.int32()))
        yield pa.RecordBatch.from_arrays(columns, names=["trigger", "phrase", "id", "at", "more", "n"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``LENGTH``-byte strings that start in the given phrases of each text."""
    for batch in pieces(batches, "text", HASHED_BYTES):
        data, offsets = text_buffer(batch.column("text"))
        runs = batch.column("runs")
        row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
        at, n = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in ("at", "n"))
        first = np.cumsum(n) - n
        inside = np.arange(int(n.sum())) + np.repeat(at - first, n)
        rows = np.repeat(row, n)
        _, string = rolling_hashes(data)
        columns, _ = _grouped([string[offsets[rows] + inside]], batch.column("id"), rows, inside)
        yield pa.RecordBatch.from_arrays(columns, names=["suffix", "id", "at", "more"])


def _places(rows: DataFrame, keys: list[str], *carried: str) -> DataFrame:
    """``id, at, later`` for every place of the rows; ``later`` is false for the first
    place of each key in corpus order."""
    place = F.struct("id", "at")
    ahead = F.least(place, F.coalesce(F.array_min("more"), place))
    return (
        rows.withColumn("first", F.min(ahead).over(Window.partitionBy(*keys)))
        .select("first", *carried, F.explode(F.concat(F.array(place), F.coalesce("more", F.array()))).alias("place"))
        .select("place.*", *carried, (F.col("place") != F.col("first")).alias("later"))
    )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``id, spans``: for each text, the string starts whose string also starts earlier.

    ``documents`` has ``id`` (unique) and ``text``.  ``spans`` is an array of
    ``at, n``: ``n`` starts from byte ``at`` on.  Texts without any are left out.
    """
    with workspace(documents.sparkSession, "repeats"):
        return stored(_repeated_spans(documents), "spans", keep=True)


def _repeated_spans(documents: DataFrame) -> DataFrame:
    id_type = documents.schema["id"].dataType.simpleString()
    place = f"id {id_type}, at int, more array<struct<id: {id_type}, at: int>>"
    same = Window.partitionBy("trigger")
    phrases = (
        documents.select("id", "text")
        .mapInArrow(_phrases, f"trigger long, phrase long, {place}, n int")
        .withColumn("least", F.min("phrase").over(same))
        .withColumn("most", F.max("phrase").over(same))
        .withColumn("rows", F.count(F.lit(1)).over(same))
        .where("rows > 1 OR more IS NOT NULL")
        .withColumn("shared", F.col("least") != F.col("most"))
    )
    # The shuffle by trigger already brings equal phrases together.
    marks = stored(
        _places(phrases, ["trigger", "phrase"], "n", "shared").where("later OR shared"),
        "phrases",
    )
    open_ = marks.where("NOT later").groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    suffixes = (
        documents.select("id", "text")
        .join(open_, "id")
        .mapInArrow(_suffixes, f"suffix long, {place}")
        .withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("suffix")))
        .where("rows > 1 OR more IS NOT NULL")
    )
    later = _places(suffixes, ["suffix"]).where("later").select("id", "at", F.lit(1).alias("n"))
    return (
        marks.where("later")
        .select("id", "at", "n")
        .unionByName(later)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("spans"))
    )


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        out: dict[str, list] = {"kept": [], "spans": []}
        for i, spans in enumerate(batch.column("spans")):
            text = data[offsets[i] : offsets[i + 1]]
            merged = []
            if spans.is_valid and len(spans):
                at, n = (spans.values.field(k).to_numpy().astype(np.int64) for k in ("at", "n"))
                end = np.maximum.accumulate(at + n + LENGTH - 1)
                new = np.flatnonzero(np.concatenate([[True], at[1:] > end[:-1]]))
                begin, end = at[new], end[np.append(new[1:], len(at)) - 1]
                merged = [{"start": int(a), "end": int(b)} for a, b in zip(begin, end, strict=True)]
                keep = np.ones(len(text), bool)
                for a, b in zip(begin, end, strict=True):
                    keep[a:b] = False
                text = text[keep]
            out["kept"].append(text.tobytes())
            out["spans"].append(merged)
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(offsets)), pa.array(out["kept"], pa.binary()), pa.array(out["spans"], spans_type)],
            names=["id", "n_bytes", "kept", "spans"],
        )


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, kept, spans`` for every document.

    A byte goes when some 100-byte string over it also starts earlier: in a
    document with a smaller id, or further ahead in the same one.  ``spans``
    lists the maximal removed ranges as byte offsets into the UTF-8 text and
    ``kept`` the bytes that stay (they can start or end within a character).

    Null texts count as empty; texts under 100 bytes stay whole.  Rows with a
    null id are left out; of rows that repeat an id the one with the greatest
    text counts.  Other columns are ignored.
    """
    docs = one_row_per_id(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
    id_type = docs.schema["id"].dataType.simpleString()
    return (
        docs.join(repeated_spans(docs), "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(_removed, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start: int, end: int>>")
        .withColumnRenamed("id", id_col)
    )


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
