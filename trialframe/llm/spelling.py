"""Groups of spelling variants: words that are one edit apart, led by the most frequent one.

Words are compared densely, as matrices of code points padded to one length: if the
common beginning and the common end of two words together reach the longer length
less one, they differ by a single inserted, deleted or replaced code point.  An edit
leaves either the first or the last half of a word as it is, so only blocks of words
that share one of these, and whose lengths fit, are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.tables import broadcast_if_small, stored, workspace
from trialframe.llm.text import pieces

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Distinct words that a task counts before it passes them on.
MOST_COUNTED = 200_000
# Words in one block, words of small groups handled together, and code points compared at a time.
BLOCK, TOGETHER, COMPARED = 2048, 1 << 16, 1 << 23


def _word_counts(shortest: int):
    # Letters from A to Z and from U+00C0 to U+00FF, as UTF-8.
    word = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % shortest)

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in pieces(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).drop_null().to_pylist()
            counts.update(word.findall(b"\n".join(texts).translate(_LOWER)))
            if len(counts) > MOST_COUNTED:
                yield counted(counts)
                counts = Counter()
        yield counted(counts)

    return run


def word_counts(documents: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """``word, n``: words of at least ``shortest`` code points that occur ``fewest`` times or more.

    Words are runs of the letters A to Z (lower-cased) and U+00C0 to U+00FF.
    """
    texts = documents.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_word_counts(shortest), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _matrix(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points from the front, and from the back, padded with zeros."""
    place = np.arange(width)
    inside = place < lengths[:, None]
    front = np.where(inside, chars[np.minimum(starts[:, None] + place, len(chars) - 1)], 0)
    back = np.where(inside, chars[np.maximum(starts[:, None] + lengths[:, None] - 1 - place, 0)], 0)
    return front, back


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns agree in each pair of rows."""
    same = a == b
    return np.where(same.all(axis=1), a.shape[1], np.argmin(same, axis=1))


def single_edits(words: pa.Array, group: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words in one group that are a single edit apart.

    The words have ``longer`` code points or one less, and one word of a pair has
    ``longer``.  ``group`` ascends.
    """
    text = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy()
    front, back = _matrix(text, np.cumsum(lengths) - lengths, lengths, longer)
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    later = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(group)) - 1
    total = np.concatenate([[0], np.cumsum(later)])
    left, right, done = [], [], 0
    while done < len(group):
        end = max(done + 1, int(np.searchsorted(total, total[done] + COMPARED // longer, side="right")) - 1)
        a = np.repeat(np.arange(done, end), later[done:end])
        b = np.arange(total[end] - total[done]) - np.repeat(total[done:end] - total[done], later[done:end]) + a + 1
        fits = np.maximum(lengths[a], lengths[b]) == longer
        a, b = a[fits], b[fits]
        near = _common(front[a], front[b]) + _common(back[a], back[b]) >= longer - 1
        left.append(a[near])
        right.append(b[near])
        done = end
    return np.concatenate(left), np.concatenate(right)


def _nearest():
    """Per word and block: how many words are near, and the most frequent of them."""

    def compared(kind: int, longer: int, groups: pa.RecordBatch) -> pa.RecordBatch:
        members = groups.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        values = members.flatten()
        words, n, part = values.field("word"), values.field("n").to_numpy(), values.field("part").to_numpy()
        group = np.repeat(np.arange(len(sizes)), sizes)
        a, b = single_edits(words, group, longer)
        # A block of two different parts is there for the pairs between them.
        between = np.repeat(groups.column("i").to_numpy() != groups.column("j").to_numpy(), sizes)
        keep = ~between[a] | (part[a] != part[b])
        text = words.to_pylist()
        if kind:
            # Words that also begin alike meet in the block of their beginning.
            half = longer // 2
            keep &= np.array([text[x][:half] != text[y][:half] for x, y in zip(a.tolist(), b.tolist())], bool)
        a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
        place = np.empty(len(text), np.int64)
        place[sorted(range(len(text)), key=text.__getitem__)] = np.arange(len(text))
        order = np.lexsort((place[b], -n[b], a))
        own, first, count = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][first]
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(own)), pa.array(count), pa.array(n[best]), words.take(pa.array(best))],
            names=["word", "n_near", "best_n", "best"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, longer = batch.column("kind").to_numpy(), batch.column("longer").to_numpy()
            for kind, length in sorted(set(zip(kinds.tolist(), longer.tolist()))):
                groups = batch.filter(pa.array((kinds == kind) & (longer == length)))
                words = np.cumsum(np.diff(groups.column("members").offsets.to_numpy()))
                done = 0
                while done < len(groups):
                    before = words[done - 1] if done else 0
                    end = max(done + 1, int(np.searchsorted(words, before + TOGETHER, side="right")))
                    yield compared(kind, length, groups.slice(done, end - done))
                    done = end

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` for every word of ``words`` (``word, n``) with a word one edit away.

    ``best`` is the near word with the largest ``n``, the smaller word if two have as many.
    """
    size = F.char_length("word")
    half = F.floor(F.col("longer") / 2).cast("int")
    ends = F.array(
        F.struct(F.lit(0).alias("kind"), F.left("word", half).alias("key")),
        F.struct(F.lit(1).alias("kind"), F.right("word", half).alias("key")),
    )
    # A word meets words of its own length and, one code point apart, shorter and longer ones.
    placed = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer")).select(
        "word", "n", "longer", F.inline(ends)
    )
    block = ["kind", "key", "longer"]
    crowded = placed.groupBy(*block).count().where(F.col("count") > BLOCK)
    crowded = stored(
        crowded.select(*[F.col(c).alias(f"_{c}") for c in block], F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "crowded"
    )
    same = (F.col("kind") == F.col("_kind")) & (F.col("key") == F.col("_key")) & (F.col("longer") == F.col("_longer"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(broadcast_if_small(crowded), same, "left").select(
        "word", "n", *block, parts.alias("parts"), F.pmod(F.xxhash64("word"), parts).cast("int").alias("part")
    )
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda j: F.struct(F.least("part", j).alias("i"), F.greatest("part", j).alias("j")),
    )
    blocks = (
        dealt.select("word", "n", "part", *block, F.inline(tiles))
        .groupBy(*block, "i", "j")
        .agg(F.collect_list(F.struct("word", "n", "part")).alias("members"))
        .where(F.size("members") > 1)
    )
    found = blocks.mapInArrow(_nearest(), "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", (-F.col("top.less")).alias("best_n"), F.col("top.best").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``): where following forms ends.

    Every step doubles the distance covered.  Forms grow in frequency, so there are no circles.
    """
    state = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = state.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        state = stored(
            state.join(onward, F.col("root") == F.col("_word"), "left").select(
                "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def spelling_variants(
    documents: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5, ratio: int = 5
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of a corpus.

    Words and their number ``n`` are as in :func:`word_counts`.  A word's ``form`` is the
    most frequent word one edit away, the smaller of two as frequent, if it occurs at least
    ``ratio`` times as often; else null.  ``root`` is where following forms ends, the word
    itself if it has none.

    Null and empty texts have no words; an empty table gives no rows.  Repeated rows count
    each time, and other columns are ignored.
    """
    with workspace(documents.sparkSession, "spelling"):
        words = stored(word_counts(documents, text_col, shortest, fewest), "words")
        near = stored(near_words(words).withColumnRenamed("word", "_word"), "near")
        known = words.join(near, F.col("word") == F.col("_word"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("best_n") >= ratio * F.col("n"), F.struct(F.col("best").alias("form"), F.col("best_n").alias("form_n"))).alias("top"),
        )
        known = stored(known.select("word", "n", "n_near", "top.form", "top.form_n"), "known")
        roots = _roots(known.where("form IS NOT NULL")).withColumnRenamed("word", "_word")
        result = known.join(roots, F.col("word") == F.col("_word"), "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
        )
        return stored(result, "spelling", keep=True)
