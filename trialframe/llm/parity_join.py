"""Near-duplicate groups from an exact Jaccard join over word shingles.

Each document's set of shingles is kept as a parity sketch: every shingle
toggles one bit, so the Hamming distance of two sketches never exceeds the
number of shingles that only one of the two documents has.  Documents are
joined by size band.  Within a band at most ``d`` shingles can differ between
two similar documents, so of ``d + 1`` sketch segments at least one must be
equal: equal segments give every candidate pair, and none is missed.

Documents with equal sets are one class from the start.  In each bucket of
equal segments the documents are first compared with its most central member,
which joins the bulk of a large group with one comparison per document.  Only
documents that this leaves in different components can have further links.  In
a small bucket they are compared with each other, after a 256-bit sketch has
ruled out most pairs.  In a large one they are joined on what sets them apart
from its centre: two similar documents that the centre does not connect must
differ from it in part in the same way, which random variants of one text do
not.  Every accepted link is verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.components import components
from trialframe.llm.tables import broadcast_if_small, one_row_per_id, read_table, stored, workspace
from trialframe.llm.text import mix, pieces, signed, text_buffer, word_hashes, words

BAND_GROWTH = 1.5
# Documents of a bucket up to this size are compared with each other.
SMALL_BUCKET = 16
SKETCH = ("s0", "s1", "s2", "s3")


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words, or null, has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[k : len(hashes) - size + 1 + k], k + 1) if len(rolled) else rolled
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h, size + 1)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def _band_starts(largest: int) -> list[int]:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(int(starts[-1] * BAND_GROWTH) + 1)
    return starts


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """One key per sketch segment, for each size band in which a similar document can lie.

    The sketch is sparse: a segment is the XOR of the codes of its odd bits.  A few
    segments more than ``d + 1`` make sure that two similar documents agree on more
    segments than a document usually has empty ones.  Then one that both fill is
    among them, and the empty ones, which unrelated documents share, need no key.

    Also returns how many keys, at least, the document shares with any similar one.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64), 0
    starts = _band_starts(n * 100 // percent)
    low, high = np.searchsorted(starts, [n, n * 100 // percent], side="right") - 1
    codes, keys, shared = mix(shingles, 7), [], []
    for band in range(low, high + 1):
        top = int(starts[band] * BAND_GROWTH)
        most = 2 * top * (100 - percent) // (100 + percent)
        fill = starts[band] * percent / 100 / (most + 1)
        spare = 3 + most // 8 + int(1.5 * (most + 1) * np.exp(-fill))
        segments = most + 1 + spare
        # The hashes are sorted, so each segment is one run of them.
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        runs = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
        parity = np.zeros(segments, np.uint64)
        parity[segment[runs].astype(np.int64)] = np.bitwise_xor.reduceat(codes, runs)
        place = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
        found = signed(mix(parity ^ mix(place, 11), 13))
        filled = np.zeros(segments, bool)
        filled[segment[runs].astype(np.int64)] = True
        if segments - filled.sum() > spare:
            keys.append(found)
            shared.append(1)
            continue
        keys.append(found[filled])
        differ = (n + min(n * 100 // percent, top)) * (100 - percent) // (100 + percent)
        shared.append(max(1, int(filled.sum()) - differ))
    return np.concatenate(keys), min(shared)


def _sketches(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sizes, codes, keys, needs, dense = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(found))
                codes.append(np.bitwise_xor.reduce(mix(found, 3)) if len(found) else np.uint64(0))
                own, need = segment_keys(found, percent)
                keys.append(own)
                needs.append(need)
                odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
                dense.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(signed(np.array(codes, np.uint64))),
                    pa.array(needs, pa.int64()),
                    *[pa.array(np.ascontiguousarray(c)) for c in np.array(dense).T],
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys), pa.int64())),
                ],
                names=["id", "n", "code", "need", *SKETCH, "keys"],
            )

    return run


def _verified(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(pieces(batches, "text_a"), "text_b"):
            same = []
            for x, y in zip(
                shingle_sets(batch.column("text_a"), shingle), shingle_sets(batch.column("text_b"), shingle), strict=True
            ):
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _differences(shingle: int, percent: int):
    """The shingles that only one of a document and its centre has, and how many of them it shares.

    Write ``a`` for the number of shingles in which A differs from the centre O and
    ``r`` for ``(100 - percent) / (100 + percent)``.  A and B are similar if they differ
    in at most ``r * (|A| + |B|)`` shingles, so they share at least half of ``a - r|A| +
    b - r|B|`` of their differences from O.  ``excess`` is ``a - r|A|``, times ``100 +
    percent``.  A document is ``far`` from O, not similar to it, if that exceeds ``r|O|``.
    Of two documents that O does not connect the one with more excess is far, which
    bounds from below what the other shares with it: ``least_near``.  The far one, say B,
    shares all but ``r * (|A| + |B|)`` of its differences, and A has at most ``100 /
    percent`` times the shingles of B: ``least_far``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(pieces(batches, "text_a"), "text_b"):
            found, excess, far, least_near, least_far = [], [], [], [], []
            for x, centre in zip(
                shingle_sets(batch.column("text_a"), shingle), shingle_sets(batch.column("text_b"), shingle), strict=True
            ):
                differ = np.setxor1d(x, centre, assume_unique=True)
                over, limit = len(differ) * (100 + percent) - len(x) * (100 - percent), len(centre) * (100 - percent)
                found.append(differ)
                excess.append(over)
                far.append(over > limit)
                least_near.append(max(1, -(-(over + max(over, limit + 1)) // (2 * (100 + percent)))))
                least_far.append(max(1, len(differ) - len(x) * (100 - percent) // percent))
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("a"),
                    batch.column("b"),
                    pa.array(excess, pa.int64()),
                    pa.array(far, pa.bool_()),
                    pa.array(least_near, pa.int64()),
                    pa.array(least_far, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(signed(np.concatenate(found)), pa.int64())),
                ],
                names=["id", "centre", "excess", "far", "least_near", "least_far", "differ"],
            )

    return run


def _pairs_by_difference(differences: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """``a, b``: documents that may be similar though their common centre does not connect them.

    The differences around a centre are put in order of rarity.  The first that two similar
    documents share has, in either of them, at least as many from there on as they share in
    all.  So each document is looked up by its rarest differences only, and a match counts
    if enough is left behind it in both.  ``parts`` has ``id, part``; documents of one part
    are connected already.
    """
    each = differences.select("centre", "id", F.explode("differ").alias("shingle"))
    # What only one document has comes first in the order of rarity, and can match nothing.
    common = each.withColumn("often", F.count(F.lit(1)).over(Window.partitionBy("centre", "shingle"))).where("often > 1")
    from_last = Window.partitionBy("centre", "id").orderBy(F.desc("often"), F.desc("shingle"))
    ranked = stored(
        common.withColumn("left", F.row_number().over(from_last))
        .join(differences.drop("differ").join(parts, "id"), ["centre", "id"])
        .withColumn("near", F.col("left") >= F.col("least_near"))
        .withColumn("far", F.col("far") & (F.col("left") >= F.col("least_far")))
        .where("near OR far")
        .select("centre", "shingle", "id", "part", "excess", "left", "near", "far"),
        "differences",
    )
    near, far = (
        ranked.where(kind).select("centre", "shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "part", "excess", "left")])
        for kind, s in (("near", "a"), ("far", "b"))
    )
    less = F.struct("excess_a", "id_a") < F.struct(F.col("excess_b").alias("excess_a"), F.col("id_b").alias("id_a"))
    enough = F.least("left_a", "left_b") * (2 * (100 + percent)) >= F.col("excess_a") + F.col("excess_b")
    return (
        near.join(far, ["centre", "shingle"])
        .where(less & enough & (F.col("part_a") != F.col("part_b")))
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .distinct()
    )


def _classes(sketches: DataFrame) -> DataFrame:
    """``n, code, first``: the documents of equal sets, and the one that stands for them."""
    return sketches.where("n > 0").groupBy("n", "code").agg(F.min("id").alias("first"))


def _buckets(docs: DataFrame, id_type: str, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and ``id, key, size`` for those that share a segment with another."""
    sketches = stored(
        docs.mapInArrow(
            _sketches(shingle, percent),
            f"id {id_type}, n long, code long, need long, {', '.join(f'{s} long' for s in SKETCH)}, keys array<long>",
        ),
        "sketches",
    )
    # The keys take much room, so they are not shuffled to find the documents that stand for others.
    firsts = broadcast_if_small(_classes(sketches).select(F.col("first").alias("id")))
    distinct = sketches.join(firsts, "id", "left_semi")
    # Buckets of at least two documents with an equal segment.
    buckets = stored(
        distinct.select("id", F.explode("keys").alias("key"))
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key")))
        .where("size > 1"),
        "buckets",
    )
    # A document that shares fewer keys than any similar one would is on its own.
    able = (
        buckets.groupBy("id")
        .agg(F.count(F.lit(1)).alias("keys"))
        .join(sketches.select("id", "need"), "id")
        .where("keys >= need")
        .select("id")
    )
    return (
        stored(sketches.drop("keys"), "sketches", keep=True),
        stored(buckets.join(able, "id", "left_semi"), "buckets", keep=True),
    )


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id`` for every document.

    Two documents link when their sets of ``shingle``-word shingles share at
    least ``percent`` hundredths of their union; ``component_id`` is the
    smallest id reachable over links.  Words are runs of characters other than
    ASCII white space, with A-Z lower-cased.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id are left out; of rows that repeat an id the one with
    the greatest text counts.  Other columns are ignored.
    """
    with workspace(documents.sparkSession, "near_duplicates"):
        groups = _near_duplicates(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle, percent)
        return stored(groups.withColumnRenamed("id", id_col), "near_duplicates", keep=True)


def _near_duplicates(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    docs = one_row_per_id(documents, "id", "text")
    id_type = docs.schema["id"].dataType.simpleString()
    with workspace(docs.sparkSession, "keys"):
        sketches, buckets = _buckets(docs, id_type, shingle, percent)
    classes = _classes(sketches)
    members = sketches.select("id", "n", "code").join(classes, ["n", "code"], "left")
    near = stored(docs.join(buckets.select("id").distinct(), "id", "left_semi"), "near")
    outline = sketches.select("id", "n", "need", *SKETCH).join(buckets.select("id").distinct(), "id", "left_semi")
    sides = {s: outline.select([F.col(c).alias(f"{c}_{s}") for c in outline.columns]) for s in "ab"}
    distance = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH])
    may_link = (distance * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)) & (
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    )

    def with_texts(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(near.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(near.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
        )

    def verified(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs).mapInArrow(_verified(shingle, percent), f"a {id_type}, b {id_type}")

    def that_may_link(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(sides["a"].withColumnRenamed("id_a", "a"), "a")
            .join(sides["b"].withColumnRenamed("id_b", "b"), "b")
            .where(may_link)
            .select("a", "b")
        )

    # The centre of a bucket is the document whose segments most others share.
    weight = buckets.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = buckets.join(weight, "id").groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("b"))
    spokes = buckets.join(centres, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(verified(that_may_link(spokes)), "links")
    joined = components(links)

    # What is left: buckets with documents that are not yet connected.
    bucket = Window.partitionBy("key")
    open_ = stored(
        buckets.join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", "size", F.coalesce("component", "id").alias("part"))
        .withColumn("least", F.min("part").over(bucket))
        .withColumn("most", F.max("part").over(bucket))
        .where("least != most")
        .drop("least", "most"),
        "open",
    )
    small, large = open_.where(F.col("size") <= SMALL_BUCKET), open_.where(F.col("size") > SMALL_BUCKET)

    # Two documents share no more large buckets than either is in.
    in_large = large.groupBy("id").agg(F.count(F.lit(1)).alias("large"))
    small = stored(small.join(outline, "id").join(in_large, "id", "left").fillna(0, "large"), "small")
    left, right = (small.select("key", *[F.col(c).alias(f"{c}_{s}") for c in small.columns if c != "key"]) for s in "ab")
    close = (
        left.join(right, "key")
        .where((F.col("id_a") < F.col("id_b")) & (F.col("part_a") != F.col("part_b")) & may_link)
        .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .agg(
            (F.count(F.lit(1)) + F.max(F.least("large_a", "large_b"))).alias("keys"),
            F.max(F.greatest("need_a", "need_b")).alias("need"),
        )
        .where("keys >= need")
        .select("a", "b")
    )

    # Who is in fewer large buckets than it shares with a similar document also meets that one in a small bucket.
    only_large = in_large.join(outline.select("id", "need"), "id").where("large >= need").select("id")
    around = (
        large.join(only_large, "id", "left_semi")
        .join(centres, "key")
        .where("id != b")
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )
    schema = f"id {id_type}, centre {id_type}, excess long, far boolean, least_near long, least_far long, differ array<long>"
    differences = stored(with_texts(around).mapInArrow(_differences(shingle, percent), schema), "differences")
    parts = large.select("id", "part").distinct()
    apart = that_may_link(_pairs_by_difference(differences, parts, percent))

    rest = stored(verified(close.unionByName(apart).distinct()), "links")
    joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    return (
        members.join(joined.withColumnRenamed("node", "first"), "first", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=90)
