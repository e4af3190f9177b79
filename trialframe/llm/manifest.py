"""A Merkle manifest of a dataset, built as an append log.

Every row is a leaf.  Leaves are numbered in order, and aligned runs of them go to
builders that work side by side.  A builder appends each node to its log as soon as
the node's subtree is complete, which is postorder.  Where a node lies in the log
follows from the number of leaves before it and the size of its subtree, so proofs
read the siblings of a leaf by position, without a search.  The last node of every log
is a leaf for the builders of the next round, until one node is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trialframe.llm.tables import broadcast_if_small, stored, workspace

PATH = "array<struct<left: boolean, digest: string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """The SHA-256 of a row: of each value its UTF-8 length, ``:`` and itself, or ``-`` for null."""

    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its path; equals the true root only for an unaltered row."""

    def parent(node: Column, step: Column) -> Column:
        other = step["digest"]
        both = F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other))
        return F.sha2(F.coalesce(both, node), 256)

    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """The nodes above and including ``leaves``, up to ``height`` levels, in order of completion.

    A node whose right neighbour does not exist has a parent of its own.
    """
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # complete subtrees without a parent: level and digest

    def raise_one_level() -> None:
        level, digest = waiting.pop()
        if waiting and waiting[-1][0] == level:
            digest = _hash(waiting.pop()[1], digest)
        else:
            digest = _hash(digest)
        log.append(digest)
        waiting.append((level + 1, digest))

    for leaf in leaves:
        log.append(leaf)
        waiting.append((0, leaf))
        while len(waiting) > 1 and waiting[-1][0] == waiting[-2][0]:
            raise_one_level()
    while waiting and waiting[-1][0] < height:
        raise_one_level()
    return log


def log_positions(level: np.ndarray, index: np.ndarray, leaves: np.ndarray | int) -> np.ndarray:
    """Where the node ``index`` of ``level`` lies in the log of a tree with so many leaves.

    Before its subtree, the log holds all subtrees that were complete by then: twice the
    leaves so far, less the number of ones in their binary form.  A subtree of ``w`` leaves
    has ``2 (w - 1)`` less the ones of ``w - 1``, plus one node for each level.
    """
    before = index << level
    width = np.minimum(1 << level, leaves - before)
    size = 2 * (width - 1) - np.bitwise_count(width - 1) + level + 1
    return 2 * before - np.bitwise_count(before) + size - 1


def _height(nodes: int, most: int) -> int:
    return min(most, (nodes - 1).bit_length())


def _logs(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sizes = batch.column("members"), batch.column("n").to_pylist()
            ends = members.offsets.to_numpy()
            digests = members.values.field("digest").to_pylist()
            logs = [append_log(digests[a:b], _height(n, height)) for a, b, n in zip(ends, ends[1:], sizes)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(logs, pa.list_(pa.string()))], names=[*batch.schema.names, "log"]
            )

    return run


def _paths(height: int):
    """Add ``paths``: for each leaf of a block the siblings on its way up, read from the log."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs, nodes = batch.column("log"), batch.column("n").to_pylist()
            counts = np.diff(batch.column("members").offsets.to_numpy())
            places, lefts, steps = [], [], []
            for m, n, start in zip(counts.tolist(), nodes, logs.offsets.to_pylist()):
                level = np.arange(_height(n, height))
                node = np.arange(m)[:, None] >> level
                sibling = node ^ 1
                exists = sibling < -(-m >> level)
                places.append(np.where(exists, start + log_positions(level, np.where(exists, sibling, 0), m), -1).ravel())
                lefts.append((sibling < node).ravel())
                steps.append(np.full(m, len(level)))
            place = np.concatenate(places) if places else np.zeros(0, np.int64)
            digests = logs.values.take(pa.array(place, pa.int64(), mask=place < 0))
            left = pa.array(np.concatenate(lefts) if lefts else [], pa.bool_())
            inner = np.cumsum(np.concatenate([[0], *steps])).astype(np.int32)
            path = pa.ListArray.from_arrays(inner, pa.StructArray.from_arrays([left, digests], ["left", "digest"]))
            outer = np.cumsum(np.concatenate([[0], counts])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(outer, path)], names=[*batch.schema.names, "paths"]
            )

    return run


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the 0-based place of a leaf in its ``tree`` by ``order``, and ``n``, the tree's leaves.

    Leaves are sorted into ranges over the whole cluster, so a tree that holds most of
    them is numbered by many tasks.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]
    parts = stored(leaves.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "parts")
    by_part = Window.partitionBy("tree")
    sizes = (
        parts.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
        .select(
            F.col("tree").alias("_tree"),
            F.col("part").alias("_part"),
            F.sum("size").over(by_part).alias("n"),
            (F.sum("size").over(by_part.orderBy("part")) - F.col("size")).alias("before"),
        )
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys[1:])) - 1
    return (
        parts.withColumn("within", within)
        .join(broadcast_if_small(sizes, 100_000), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
        .select(*leaves.columns, (F.col("before") + F.col("within")).alias("rank"), "n")
    )


def _trees(leaves: DataFrame, order: Sequence[str], height: int) -> tuple[DataFrame, DataFrame]:
    """Every leaf with the ``path`` to the ``root`` of its ``tree``, and the root of every tree."""
    carried = [c for c in leaves.columns if c not in ("tree", "digest")]
    largest = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    nodes, rounds = _numbered(leaves, order), []
    while True:
        member = F.struct("rank", "digest", *(carried if not rounds else []))
        blocks = nodes.groupBy("tree", F.shiftright("rank", height).alias("block")).agg(
            F.max("n").alias("n"), F.sort_array(F.collect_list(member)).alias("members")
        )
        schema = StructType([*blocks.schema.fields, StructField("log", ArrayType(StringType()))])
        rounds.append(stored(blocks.mapInArrow(_logs(height), schema), "logs"))
        largest = -(-largest >> height)
        if largest <= 1:
            break
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("rank"), F.element_at("log", -1).alias("digest"),
            F.ceil(F.col("n") / (1 << height)).alias("n"),
        )
    roots = rounds[-1].select("tree", F.element_at("log", -1).alias("root"))
    above = None
    for blocks in reversed(rounds):
        schema = StructType([*blocks.schema.fields, StructField("paths", ArrayType(_path_type()))])
        found = blocks.mapInArrow(_paths(height), schema).withColumn("top", F.element_at("log", -1))
        if above is None:
            found = found.select("*", F.array().cast(PATH).alias("upper"), F.col("top").alias("root"))
        else:
            upper = above.select(
                F.col("tree").alias("_tree"), F.col("rank").alias("_block"), F.col("path").alias("upper"), "root"
            )
            same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
            found = found.join(broadcast_if_small(upper, 10_000), same)
        pairs = F.arrays_zip(F.col("members").alias("m"), F.col("paths").alias("p"))
        above = found.select("tree", "root", "upper", F.explode(pairs).alias("leaf")).select(
            "tree", "leaf.m.*", F.concat("leaf.p", "upper").alias("path"), "root"
        )
    return above, roots


def _path_type() -> ArrayType:
    return StructType.fromDDL(f"path {PATH}")["path"].dataType


def merkle_manifest(
    documents: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    tree_col: str = "lang",
    carry: Mapping[str, Column] | None = None,
    height: int = 10,
) -> DataFrame:
    """``id, leaf, subroot, root, path`` for every row, and the expressions in ``carry``.

    ``leaf`` is the digest of ``columns`` (see :func:`row_digest`).  The rows of each value
    of ``tree_col`` (null is a value, and the first) form a tree in order of ``id_col``,
    whose root is ``subroot``; the subroots, in order of the value, form the tree above
    with ``root``.  Two neighbouring nodes have one parent; a last one without neighbour
    has its own.  ``path`` leads from the leaf to ``root``: at each step the sibling's
    ``digest``, null if there is none, and whether it stands on the ``left``.

    Every row is a leaf: rows that repeat an id follow one another in order of their
    digest, and rows with a null id come first.  Builders take ``2 ** height`` leaves each.
    An empty table gives no rows.
    """
    carry = carry or {}
    with workspace(documents.sparkSession, "manifest"):
        leaves = stored(
            documents.select(
                F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"),
                F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in carry.items()]).alias("carried"),
            ),
            "leaves",
        )
        rows, roots = _trees(leaves, ["id", "digest"], height)
        subroots = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"))
        top, _ = _trees(stored(subroots, "subroots"), ["id"], height)
        top = top.select(
            F.col("id").alias("_tree"), F.col("path").alias("upper"), F.col("root").alias("top")
        )
        result = rows.join(broadcast_if_small(top, 10_000), F.col("tree").eqNullSafe(F.col("_tree"))).select(
            F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
            F.col("top").alias("root"), F.concat("path", "upper").alias("path"),
            *[F.col("carried")[name].alias(name) for name in carry],
        )
        return stored(result, "manifest", keep=True)
