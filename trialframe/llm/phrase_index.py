"""Benchmark decontamination with a positional index.

The index keeps each document's words by position.  A match with gaps still has two
matching words around every place between its first and its last word, with no more
words between them than a gap may have.  So one place is chosen in every test phrase,
where the pairs of near words around it are rarest in the corpus, and only these pairs
are looked up.  Their positions, shifted back by the offset in the item, are where the
item could lie; there the rest of its words are compared inside the document's row.
Runs of matching offsets are exact phrase matches; runs with small gaps are proximity
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import broadcast_if_small, one_row_per_id, read_table, stored, workspace

# Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Up to this many word pairs to look up, of a few dozen bytes each, are sent to every task.
MOST_LOOKUPS = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def index_words(text: str | Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _index(documents: DataFrame) -> DataFrame:
    """``id, words``: the words of each document by position."""
    return stored(documents.select("id", index_words("text").alias("words")), "index")


def _lookups(items: DataFrame, index: DataFrame, gap: int) -> DataFrame:
    """``item, n, start, first, second, apart``: the word pairs by which every match of an item is found.

    ``items`` has ``item, words, need``; a match spans at least ``need`` words, two or more.
    """
    words = stored(items.where("need > 1").select("item", "need", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")), "item-words")
    vocabulary = words.select("word").distinct()
    counts = (
        index.select(F.explode("words").alias("word"))
        .join(broadcast_if_small(vocabulary), "word", "left_semi")
        .groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    words = stored(words.join(counts, "word", "left").fillna(0.0, "count"), "item-words")
    second = words.select("item", F.col("at").alias("end"), F.col("word").alias("second"), F.col("count").alias("count_2"))
    pairs = (
        words.withColumn("end", F.explode(F.sequence(F.col("at") + 1, F.col("at") + gap + 1)))
        .join(second, ["item", "end"])
        .select("item", "need", "n", F.col("at").alias("start"), "end", F.col("word").alias("first"), "second", (F.col("count") * F.col("count_2")).alias("cost"))
        # A pair lies around each place from its first word on to the one before its second.
        .withColumn("place", F.explode(F.sequence(F.col("start"), F.col("end") - 1)))
    )
    # The cheapest place of the phrase that begins at each word; a match that begins there holds it.
    places = pairs.groupBy("item", "need", "n", "place").agg(F.sum("cost").alias("cost"))
    begins = F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("need") + 2), F.least("place", F.col("n") - F.col("need")))
    chosen = (
        places.withColumn("begin", F.explode(begins))
        .groupBy("item", "begin").agg(F.min(F.struct("cost", "place"))["place"].alias("place"))
        .select("item", "place").distinct()
    )
    return pairs.join(chosen, ["item", "place"]).select(
        "item", "n", "start", "first", "second", (F.col("end") - F.col("start")).alias("apart")
    ).distinct()


def _places(index: DataFrame, items: DataFrame, gap: int) -> DataFrame:
    """``id, item, shift, part``: where an item could lie, ``shift`` words after the start of a document.

    ``part`` holds the document's words there, cut out while its row is at hand, so that
    documents are not shuffled.  ``shift`` is negative where only the end of the item fits in.
    """
    lookups = stored(_lookups(items, index, gap), "lookups")
    pair = F.xxhash64("first", "second", "apart")
    # Each word with the gap + 1 words after it.
    ahead = [F.slice("words", d + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{d}") for d in range(gap + 2)]
    near = F.array(*[F.struct(F.col(f"near.w{d}").alias("second"), F.lit(d).alias("apart")) for d in range(1, gap + 2)])
    found = (
        index.select("id", "words", F.posexplode(F.arrays_zip(*ahead)).alias("at", "near"))
        .withColumn("first", F.col("near.w0"))
        .join(broadcast_if_small(lookups.select("first").distinct()), "first", "left_semi")
        .select("id", "words", "at", "first", F.inline(near))
        .where("second IS NOT NULL")
        .select("id", "words", "at", pair.alias("pair"))
        .join(broadcast_if_small(lookups.select("item", "n", "start", pair.alias("pair")), MOST_LOOKUPS), "pair")
        .select("id", "words", "item", "n", (F.col("at") - F.col("start")).alias("shift"))
        .select("id", "item", "shift", F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("n") + F.least("shift", F.lit(0))).alias("part"))
    )
    single = broadcast_if_small(items.where("need = 1").select("item", F.col("words")[0].alias("word")))
    alone = index.select("id", F.posexplode("words").alias("shift", "word")).join(single, "word").select("id", "item", "shift", F.array("word").alias("part"))
    return found.unionByName(alone)


def _runs(matched: Column, gap: int) -> Column:
    """Runs ``a, b, words`` of ascending offsets with at most ``gap`` others between two of them."""

    def step(runs: Column, at: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["a"].alias("a"), at.alias("b"), (last["words"] + 1).alias("words"))
        new = F.struct(at.alias("a"), at.alias("b"), F.lit(1).alias("words"))
        goes_on = F.coalesce(at - last["b"] <= gap + 1, F.lit(False))
        return F.when(goes_on, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(new)))

    return F.aggregate(matched, F.array().cast("array<struct<a: int, b: int, words: int>>"), step)


def _matches(index: DataFrame, tests: DataFrame, window: int, gap: int) -> DataFrame:
    items = tests.select("item", index_words("text").alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("need", F.least(F.size("words"), F.lit(window))), "items")
    asked = items.select("item", F.col("words").alias("item_words"), "need")
    offsets = F.sequence(F.lit(0), F.size("item_words") - 1)
    before = F.least("shift", F.lit(0))
    matched = F.filter(offsets, lambda i: F.get("part", i + before) == F.get("item_words", i))
    # A match with gaps holds at least every (gap + 1)-th of its words.
    checked = (
        _places(index, items, gap)
        .join(broadcast_if_small(asked, 100_000), "item")
        .select("id", "item", "shift", "need", matched.alias("matched"))
        .where(F.size("matched") * (gap + 1) >= F.col("need"))
    )

    def runs(gap: int, kind: str) -> Column:
        whole = F.filter(_runs(F.col("matched"), gap), lambda r: r["b"] - r["a"] + 1 >= F.col("need"))
        return F.transform(whole, lambda r: F.struct(r["a"].alias("a"), r["b"].alias("b"), r["words"].alias("words"), F.lit(kind).alias("kind")))

    found = runs(0, "phrase")
    if gap:
        found = F.concat(found, F.filter(runs(gap, "proximity"), lambda r: r["words"] < r["b"] - r["a"] + 1))
    return checked.select("id", "item", "shift", F.inline(found)).select(
        "id", "item", (F.col("a") + F.col("shift")).alias("first"), (F.col("b") + F.col("shift")).alias("last"), "words", "kind"
    ).distinct()


def phrase_matches(documents: DataFrame, items: DataFrame, window: int = 13, gap: int = 2) -> DataFrame:
    """``id, item, first, last, words, kind`` for every place where a document holds item text.

    ``documents`` has ``id, text`` and ``items`` has ``item, text``, with unique ids.
    A ``phrase`` match is a run of at least ``window`` consecutive item words (of
    all words, for a shorter item).  A ``proximity`` match spans as many words but
    misses some, at most ``gap`` in a row.  ``first`` and ``last`` are word positions
    in the document.  Null texts have no words and match nothing.
    """
    return _matches(_index(documents), items, window, gap)


def contamination(
    documents: DataFrame,
    items: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    gap: int = 2,
) -> DataFrame:
    """``id, n_words, n_hit, items, near_items`` for every document.

    ``n_hit`` counts the words inside exact phrase matches, ``items`` lists the test
    items found so, and ``near_items`` those found only with some words missing,
    at most ``gap`` in a row.  Null texts have no words.  Rows with a null id are left out; of
    rows that repeat an id the one with the greatest text counts.  Other columns
    are ignored.
    """
    with workspace(documents.sparkSession, "contamination"):
        return stored(_contamination(documents, items, window, id_col, text_col, item_col, item_text_col, gap), "contamination", keep=True)


def _contamination(
    documents: DataFrame, items: DataFrame, window: int, id_col: str, text_col: str, item_col: str, item_text_col: str, gap: int
) -> DataFrame:
    docs = one_row_per_id(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
    tests = one_row_per_id(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), "item", "text")
    index = _index(docs)
    exact = F.col("kind") == "phrase"
    items_found = F.collect_set(F.when(exact, F.col("item")))
    hits = (
        _matches(index, tests, window, gap)
        .groupBy("id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list(F.when(exact, F.sequence("first", "last")))))).alias("n_hit"),
            F.sort_array(items_found).alias("items"),
            F.sort_array(F.array_except(F.collect_set(F.when(~exact, F.col("item"))), items_found)).alias("near_items"),
        )
    )
    item_type = tests.schema["item"].dataType.simpleString()
    return (
        index.select("id", F.size("words").cast("long").alias("n_words"))
        .join(hits, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            *[F.coalesce(c, F.array().cast(f"array<{item_type}>")).alias(c) for c in ("items", "near_items")],
        )
    )


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words are test text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and whether that contaminates it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.array_sort(F.transform("near_items", lambda x: x.cast("string"))).alias("near_items"),
    )
