"""Near-duplicate groups from SimHash fingerprints that meet at anchor points.

Two fingerprints that differ in at most ``t`` of 64 bits agree closely somewhere: of
``t + 1`` windows, which together cover each bit twice, one holds at most one of the
differing bits.  In each window the anchors are the codewords of the Hamming code of
length 15, combined with the window's other bits as they are.  That code has a codeword
within one bit of every word, so each fingerprint has a home anchor at covering radius 1.
It is sent to all anchors within the radius plus the one bit that may differ.  There it
meets every similar fingerprint that has its home at the anchor, so none is missed.

Fingerprints are compared once, however many documents share them, and an anchor
returns links that connect its groups rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.components import components
from trialframe.llm.tables import broadcast_if_small, one_row_per_id, read_table, stored, workspace
from trialframe.llm.text import pieces, signed

SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Shingles hashed at a time, and fingerprint pairs compared at a time.
HASHES, PAIRS = 1 << 16, 1 << 21
# An anchor with more fingerprints than this is compared by several tasks.
MOST_AT_ANCHOR = 4096
SAMPLE = 32


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """The 64-bit SimHash of a text's ``size``-word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 hashes set it.  A text of fewer
    words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    plain = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASHES):
        hashes = [digest(plain[a:b], SEED) for a, b in zip(starts[i : i + HASHES], ends[i : i + HASHES])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            found = np.array([fingerprint(t, size) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(signed(found))], names=["id", "code"])

    return run


def _hamming_code() -> tuple[np.ndarray, np.ndarray]:
    """For every 15-bit word its codeword within one bit, and up to eight within two bits (-1: no more)."""
    word = np.arange(1 << 15)
    check = np.zeros_like(word)
    for bit in range(15):
        check ^= np.where(word >> bit & 1, bit + 1, 0)
    home = np.where(check > 0, word ^ (1 << np.maximum(check - 1, 0)), word)
    near = np.full((len(word), 8), -1)
    near[:, 0] = home
    # A codeword two bits away: the places of both bits, counted from 1, add up (without carry) to the check.
    filled = np.ones(len(word), np.int64)
    for a in range(1, 16):
        b = check ^ a
        pair = (check > 0) & (b > a)
        near[pair, filled[pair]] = (word ^ (1 << (a - 1)) ^ (1 << np.maximum(b - 1, 0)))[pair]
        filled += pair
    return home, near


def windows(most: int) -> list[tuple[int, int]]:
    """Start and width of ``most + 1`` windows on a ring of 64 bits that cover each bit twice."""
    edges = [round(64 * i / (most + 1)) for i in range(most + 2)]
    sizes = np.diff(edges)
    return [(edges[i], int(sizes[i] + sizes[(i + 1) % (most + 1)])) for i in range(most + 1)]


def _anchors(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, near = _hamming_code()
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            for number, (start, width) in enumerate(windows(most)):
                turned = codes >> np.uint64(start) | codes << np.uint64((64 - start) % 64) if start else codes
                bits = (turned & np.uint64((1 << width) - 1)).astype(np.int64)
                word, rest = bits & 0x7FFF, bits >> 15
                # Either the differing bit is one of the code's 15, or one of the others.
                anchors = [(near[word, k], rest) for k in range(8)]
                anchors += [(home[word], rest ^ (1 << k)) for k in range(width - 15)]
                for k, (codeword, other) in enumerate(anchors):
                    there = codeword >= 0
                    key = (number << 50) + (other << 15) + codeword
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[there]), pa.array(codes[there].view(np.int64)), pa.array(np.full(there.sum(), k == 0))],
                        names=["anchor", "code", "home"],
                    )

    return run


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``; ``root`` names the first member of every group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _links(most: int):
    """Compare fingerprints that arrive sorted by anchor; return links that connect each group."""

    def compared(codes: np.ndarray, home: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        first = np.repeat(starts, np.diff(np.append(starts, len(group))))
        size = np.repeat(np.diff(np.append(starts, len(group))), np.diff(np.append(starts, len(group))))
        at = np.flatnonzero(home & (size > 1))
        total = np.concatenate([[0], np.cumsum(size[at])])
        root, done = np.arange(len(codes)), 0
        while done < len(at):
            end = max(done + 1, int(np.searchsorted(total, total[done] + PAIRS, side="right")) - 1)
            own = np.repeat(at[done:end], size[at[done:end]])
            other = np.arange(total[end] - total[done]) - np.repeat(total[done:end] - total[done], size[at[done:end]]) + first[own]
            close = np.bitwise_count(codes[own] ^ codes[other]) <= most
            root = _merged(root, own[close], other[close])
            done = end
        linked = codes != codes[root]
        return pa.RecordBatch.from_arrays(
            [pa.array(signed(codes[linked])), pa.array(signed(codes[root][linked]))], names=["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if left is None else pa.concat_tables([left, table])
            # The last anchor may go on in the next batch.
            anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
            changes = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1
            if len(changes):
                group = np.zeros(len(anchor), np.int64)
                group[changes] = 1
                whole = table.slice(0, changes[-1])
                yield compared(
                    whole["code"].to_numpy().view(np.uint64), whole["home"].to_numpy(), np.cumsum(group)[: changes[-1]]
                )
                table = table.slice(changes[-1])
            left = table
        if left is not None:
            yield compared(left["code"].to_numpy().view(np.uint64), left["home"].to_numpy(), np.zeros(len(left), np.int64))

    return run


def similar_codes(codes: DataFrame, most: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``codes.code`` which differ in at most ``most`` bits.

    ``codes`` holds each fingerprint once, as a signed long.
    """
    if not 0 < most <= 7:
        raise ValueError("most must be from 1 to 7: with more, the windows are shorter than the code")
    spots = "anchor long, code long, home boolean"
    met = codes.mapInArrow(_anchors(most), spots)
    # Crowded anchors, estimated from a share of the fingerprints, are dealt to several tasks.
    share = codes.where(F.pmod(F.xxhash64("code"), F.lit(SAMPLE)) == 0).mapInArrow(_anchors(most), spots)
    crowded = stored(
        share.groupBy("anchor").count().where(F.col("count") * SAMPLE > MOST_AT_ANCHOR)
        .select(F.col("anchor").alias("_anchor"), F.ceil(F.col("count") * SAMPLE / MOST_AT_ANCHOR).cast("int").alias("parts")),
        "crowded",
    )
    # Part i x parts + j compares what falls into the i-th and the j-th share of an anchor.
    own = F.pmod(F.xxhash64("code", F.lit(1)), F.col("parts")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j)
    )
    dealt = met.join(broadcast_if_small(crowded), F.col("anchor") == F.col("_anchor"), "left").select(
        "anchor", "code", "home", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("part")
    )
    sorted_ = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return sorted_.mapInArrow(_links(most), "a long, b long").distinct()


def simhash_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, most: int = 4
) -> DataFrame:
    """``id, fingerprint, component_id`` for every document.

    Documents link when their fingerprints differ in at most ``most`` bits;
    ``component_id`` is the smallest id reachable over links.  ``fingerprint`` is 16 hex
    digits (see :func:`fingerprint`).  Words are runs of characters other than ASCII white
    space, with A-Z lower-cased.

    Null, empty and blank texts have the fingerprint 0 and are linked like any others.
    Rows with a null id are left out; of rows that repeat an id the one with the greatest
    text counts.  Other columns are ignored.
    """
    with workspace(documents.sparkSession, "simhash"):
        docs = one_row_per_id(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
        id_type = docs.schema["id"].dataType.simpleString()
        prints = stored(docs.mapInArrow(_fingerprints(size), f"id {id_type}, code long"), "fingerprints")
        codes = stored(prints.groupBy("code").agg(F.min("id").alias("first")), "codes")
        groups = components(stored(similar_codes(codes.select("code"), most), "links"))
        least = (
            groups.join(codes, F.col("node") == F.col("code")).groupBy("component").agg(F.min("first").alias("component_id"))
        )
        known = codes.join(groups.join(least, "component"), F.col("code") == F.col("node"), "left").select(
            F.col("code").alias("_code"), F.coalesce("component_id", "first").alias("component_id")
        )
        result = prints.join(broadcast_if_small(stored(known, "groups")), F.col("code") == F.col("_code")).select(
            F.col("id").alias(id_col), F.format_string("%016x", "code").alias("fingerprint"), "component_id"
        )
        return stored(result, "simhash", keep=True)


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return simhash_groups(read_table(spark, folder, "documents"))
