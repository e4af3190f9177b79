"""Mixing sources to target weights along a training curriculum.

Each source has a weight schedule over training time, which runs from 0 to 1.
The integral of a schedule is the source's total weight and decides how many
words the mix takes from it.  The running integral is its cumulative demand:
inverting it gives the time at which the mix reaches each word of the source,
and so a training position for every document.  Sorting by position gives the
training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.tables import broadcast_if_small, one_row_per_id, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words (runs of characters other than ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target``: words to take from each source.

    ``sources`` has ``source, source_size, weight``.  The targets divide ``share``
    times all words by weight.  None exceeds ``repeats`` times its source; what is
    cut off goes to the others by weight, until none is above its limit.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    # Fill the sources in the order in which they reach their limit as the common
    # level (words per unit of weight) rises.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(cap).over(above), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def _curves(schedule: DataFrame) -> DataFrame:
    """``source, weight, curve``: the integral of each schedule, in total and phase by phase."""
    area = F.col("weight") * (F.col("end") - F.col("start"))
    by_time = Window.partitionBy("source").orderBy("start")
    return (
        schedule.where(area > 0)
        .select("source", "start", "end", F.sum(area).over(by_time).alias("upto"), area.alias("area"))
        .groupBy("source")
        .agg(
            F.max("upto").alias("weight"),
            F.sort_array(F.collect_list(F.struct("start", "end", "upto", "area"))).alias("curve"),
        )
    )


def _time_of(demand: Column, curve: Column) -> Column:
    """The time at which the running integral of a schedule reaches ``demand``."""
    phase = F.element_at(F.filter(curve, lambda p: (p["upto"] > demand) | (p == F.element_at(curve, -1))), 1)
    done = (demand - (phase["upto"] - phase["area"])) / phase["area"]
    return phase["start"] + F.least(done, F.lit(1.0)) * (phase["end"] - phase["start"])


def training_mix(
    documents: DataFrame,
    schedule: DataFrame,
    share: float = 1.5,
    repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    parts: int = 1024,
) -> DataFrame:
    """One row per document, in the order in which training first meets it.

    ``schedule`` has ``source, start, end, weight``: the weight of a source (null
    is a source too) from one time to another, within 0 to 1.  Sources without a
    positive weight are not taken from.

    Returns ``id, source, size, source_size, target, taken, copies``.  ``copies``
    lists the times (``position``) at which a document is read and the ``words``
    read of it; ``taken`` is their sum.  A source is read in an order fixed by
    ``seed``, again from the start if its target exceeds its size; the last
    document is cut where the target is met.

    Null and blank texts have size 0 and are never taken.  Rows with a null id are
    left out; rows that repeat an id count once.  Other columns are ignored.
    The running word count of a source is built from ``parts`` slices, so that a
    large source is spread over as many tasks.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")
    )
    rows = stored(one_row_per_id(rows, "id", "source", "size"), "sizes")
    place = F.xxhash64(F.lit(seed), "id")
    rows = rows.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(parts)))

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).alias("n")
    curves = _curves(schedule).alias("c")
    known = sizes.join(curves, F.col("n.source").eqNullSafe(F.col("c.source")), "left").select(
        "n.source", "source_size", "weight", "curve"
    )
    plan = targets(known.where("weight > 0"), share, repeats).unionByName(
        known.where("weight IS NULL").withColumn("target", F.lit(0.0))
    )

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        rows.groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    slices = (
        slices.alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .select(F.col("s.source").alias("of"), F.col("part").alias("of_part"), "before", "source_size", "target", "weight", "curve")
    )
    within = Window.partitionBy("source", "part").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(broadcast_if_small(slices, 100_000), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("begin", F.col("before") + F.col("ahead"))
    )

    def copy(turn: int) -> Column:
        at = F.col("begin") + F.lit(turn) * F.col("source_size")
        words = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), F.round("target").cast("long") - at))
        return F.struct(_time_of(at * F.col("weight") / F.nullif("target", F.lit(0.0)), F.col("curve")).alias("position"), words.alias("words"))

    copies = F.filter(F.array(*[copy(turn) for turn in range(math.ceil(repeats))]), lambda c: c["words"] > 0)
    return (
        laid.withColumn("copies", F.when(F.col("target") > 0, copies).otherwise(F.filter(copies, lambda c: F.lit(False))))
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]))
        .select("id", "source", "size", "source_size", "target", "taken", "copies")
        .orderBy(F.get("copies", F.lit(0))["position"].asc_nulls_last(), "id")
        .withColumnRenamed("id", id_col)
    )


def fading_schedule(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """A two-phase schedule: the heaviest sources fade over training, the lightest grow.

    The sources, in code-point order with null last, weigh ``weights`` in turn.
    """
    heavy, light = max(weights), min(weights)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))) + 1)
    ranked = documents.select("source").distinct().select("source", weight.alias("whole"))
    tilt = F.when(F.col("whole") == heavy, 0.5).when(F.col("whole") == light, -0.5).otherwise(0.0)
    phases = F.array(
        F.struct(F.lit(0.0).alias("start"), F.lit(0.5).alias("end"), (F.col("whole") * (1 + tilt)).alias("weight")),
        F.struct(F.lit(0.5).alias("start"), F.lit(1.0).alias("end"), (F.col("whole") * (1 - tilt)).alias("weight")),
    )
    return ranked.select("source", F.inline(phases))


def training_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, half as many words again, with sources weighing 5, 2 and 1 in turn."""
    documents = read_table(spark, folder, "documents")
    mixed = training_mix(documents, fading_schedule(documents))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
