"""Scoring text with a log-bilinear neural language model.

Frequent words have vectors of their own; their number grows with the square root
of the number of distinct words, so the model keeps up with the corpus and stays
small enough to send to every task.  Rarer words share a vector with others of the
same ending.  The words before a token are mapped to vectors, one table for each
position, and summed.  The product of the sum with the vector of each ending gives
the chances of the next word's ending, and its product with the vectors of that
ending's words those of the word itself.  Among words that share a vector each is as
likely as its smoothed corpus count says.  Together this is one normalised
distribution over all words, seen or not.

Word counts cover the whole training text.  The network is trained in numpy with
noise-contrastive estimation: every partition makes one pass over its own text
from the same start, and the results are averaged by the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import fold, one_row_per_id, read_table, stored
from trialframe.llm.text import _LOWER, mix, pieces, signed, text_buffer, word_hashes, words

ENDINGS = 64
END = 0  # ending and vector of the end-of-text token
END_WORD = np.uint64(0x5EED)


@dataclass
class Vocabulary:
    """The most frequent words with their counts and vectors, and totals for every vector.

    Vectors are numbered by ending: first the one that the rarer words share, then
    those of single words.
    """

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    vectors: np.ndarray
    first: np.ndarray  # first vector of each ending, and their number
    sums: np.ndarray  # corpus count per vector
    kinds: np.ndarray  # distinct words per vector
    alone: np.ndarray  # whether the vector is that of a single word
    tokens: int
    distinct: int


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word, with an end token after each text; and where texts start."""
    data, offsets = text_buffer(texts)
    starts, ends, first = words(data, offsets)
    last = _LOWER[data[ends - 1]].astype(np.uint64)
    before = _LOWER[data[np.maximum(ends - 2, starts)]].astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS - 1)).astype(np.int64) + 1
    place = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = np.full(len(starts) + len(texts), END_WORD)
    hashes[place] = word_hashes(data, starts, ends)
    endings = np.full(len(hashes), END)
    endings[place] = ending
    return hashes, endings, first + np.arange(len(texts) + 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", 8 << 20):
        hashes, endings, _ = tokens(batch.column("text"))
        found, one, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(found)), pa.array(endings[one].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"]
        )


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each word occurs in all texts (end tokens included)."""
    found = documents.select("text").mapInArrow(_counts, "word long, ending int, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, known: int = 1 << 17) -> Vocabulary:
    """Give the most frequent words vectors of their own; keep the ``known`` most frequent at hand.

    Twice the square root of the number of distinct words get one.
    """
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toArrow()
    total, different = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    total[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy()
    different[by_ending["ending"].to_numpy()] = by_ending["kinds"].to_numpy()
    own = int(2 * different.sum() ** 0.5)
    top = counts.orderBy(F.desc("n"), "word").limit(max(known, own)).toArrow()
    hashes, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    single = np.flatnonzero(ending != END)[:own]
    single = single[np.argsort(ending[single], kind="stable")]
    first = np.arange(ENDINGS + 1) + np.searchsorted(ending[single], np.arange(ENDINGS + 1))
    vectors = first[ending]
    vectors[single] = np.arange(len(single)) + ending[single] + 1
    sums, kinds, alone = np.zeros(first[-1]), np.zeros(first[-1]), np.ones(first[-1], bool)
    sums[first[:-1]], kinds[first[:-1]] = total, different
    np.subtract.at(sums, first[ending[single]], n[single])
    np.subtract.at(kinds, first[ending[single]], 1)
    sums[vectors[single]], kinds[vectors[single]] = n[single], 1
    alone[first[1:-1]] = False
    order = np.argsort(hashes.view(np.uint64))
    return Vocabulary(
        hashes.view(np.uint64)[order], n[order], vectors[order], first, sums, kinds, alone, int(total.sum()), int(different.sum())
    )


def look_up(known: Vocabulary, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each word and its count, 0 if it is not among the words at hand."""
    if not len(known.words):
        return known.first[endings], np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known.words, hashes), len(known.words) - 1)
    hit = known.words[at] == hashes
    return np.where(hit, known.vectors[at], known.first[endings]), np.where(hit, known.counts[at], 0)


def _grouped(numbers: np.ndarray, most: int) -> np.ndarray:
    """The order that puts equal numbers together; numpy sorts short integers much faster."""
    return np.argsort(numbers.astype(np.uint16) if most < 1 << 16 else numbers, kind="stable")


def _chances(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Normalised log-probability of the chosen column of each row; overwrites ``scores``."""
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(scores)), chosen]
    return picked - np.log(np.exp(scores, out=scores).sum(axis=1))


class LogBilinear:
    """Context tables (position, vector, axis) and output vectors of endings and words.

    The last axis of an output vector is its bias.
    """

    def __init__(self, known: Vocabulary, context: int = 5, axes: int = 16):
        random = np.random.default_rng(0)
        self.first = known.first
        self.ending = np.repeat(np.arange(ENDINGS), np.diff(known.first))
        share = (known.sums + 0.5) / (known.sums + 0.5).sum()
        of_ending = np.add.reduceat(share, self.first[:-1])
        # Log-probabilities without context, which are also those of the noise.
        self.endings_alone = np.log(of_ending).astype(np.float32)
        self.words_alone = np.log(share / of_ending[self.ending]).astype(np.float32)
        self.context = random.normal(0, 0.1, (context, len(share), axes)).astype(np.float32)
        self.endings, self.words = (
            np.column_stack([random.normal(0, 0.1, (len(bias), axes)), bias]).astype(np.float32)
            for bias in (self.endings_alone, self.words_alone)
        )
        self.steps = [np.full(len(t), 1e-6, np.float32) for t in (*self.context, self.endings, self.words)]

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.endings, self.words]

    def history(self, vectors: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Vectors of the words before each token; before a text lies the end token."""
        place = np.arange(len(vectors)) - np.repeat(first[:-1], np.diff(first))
        past = np.full((len(self.context), len(vectors)), END)
        for k in range(len(past)):
            past[k, k + 1 :] = np.where(place[k + 1 :] > k, vectors[: max(0, len(vectors) - k - 1)], END)
        return past

    def _hidden(self, past: np.ndarray) -> np.ndarray:
        out = np.ones((past.shape[1], self.context.shape[2] + 1), np.float32)
        out[:, :-1] = sum(t[p] for t, p in zip(self.context, past, strict=True))
        return out

    def log_probabilities(self, past: np.ndarray, vectors: np.ndarray, block: int = 1 << 16) -> np.ndarray:
        """Normalised natural log-probabilities of the given vectors."""
        out = np.empty(len(vectors), np.float32)
        for a in range(0, len(vectors), block):
            hidden, now = self._hidden(past[:, a : a + block]), vectors[a : a + block]
            ending = self.ending[now]
            likely = _chances(hidden @ self.endings.T, ending)
            order = _grouped(ending, ENDINGS)
            bounds = np.searchsorted(ending[order], np.arange(ENDINGS + 1))
            for e in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.first) > 1)):
                rows, start = order[bounds[e] : bounds[e + 1]], self.first[e]
                likely[rows] += _chances(hidden[rows] @ self.words[start : self.first[e + 1]].T, now[rows] - start)
            out[a : a + block] = likely
        return out

    def _step(self, table: int, rows: np.ndarray, change: Iterable[np.ndarray], rate: float) -> None:
        """Add up the changes of each row, given by axis, and take a step that shrinks as the row is trained."""
        values = [*self.context, self.endings, self.words][table]
        total = np.array([np.bincount(rows, c, len(values)) for c in change]).T
        touched = np.flatnonzero(np.bincount(rows, minlength=len(values)))
        total = total[touched].astype(np.float32)
        self.steps[table][touched] += (total * total).mean(axis=1)
        values[touched] += rate * total / np.sqrt(self.steps[table][touched])[:, None]

    def learn(self, past: np.ndarray, vectors: np.ndarray, rate: float = 0.1, steps: int = 16, noise: int = 4) -> None:
        """One pass of noise-contrastive estimation, in ``steps`` steps.

        The noise for a token's ending is that of other tokens of the block, and the noise
        for the word that of others with the same ending, so both follow the corpus.
        """
        random = np.random.default_rng(len(vectors))
        block = max(256, -(-len(vectors) // steps))
        for a in range(0, len(vectors), block):
            before, real = past[:, a : a + block], vectors[a : a + block]
            hidden = self._hidden(before)
            by_axis = np.ascontiguousarray(hidden.T, np.float64)
            ending = self.ending[real]
            order = _grouped(ending, ENDINGS)
            often = np.bincount(ending, minlength=ENDINGS)
            start, size = np.repeat(np.cumsum(often) - often, often), np.repeat(often, often)
            place = np.arange(len(real))
            other, same = np.empty((2, noise, len(real)), np.int64)
            for k, shift in enumerate(random.integers(1, 1 << 30, noise)):
                other[k] = np.roll(place, shift % len(real))
                same[k, order] = order[start + (place - start + shift) % size]
            up = np.zeros_like(hidden)
            choice = np.diff(self.first)[ending] > 1
            for table, right, wrong, alone, counts in (
                (-2, ending, ending[other], self.endings_alone, None),
                (-1, real, real[same], self.words_alone, choice),
            ):
                output = self.parameters()[table]
                rows = np.concatenate([right[None], wrong])
                weights = output[rows]
                odds = np.einsum("kna,na->kn", weights, hidden) - alone[rows] - np.float32(np.log(noise))
                push = -1 / (1 + np.exp(-odds))
                push[0] += 1
                if counts is not None:
                    push *= counts
                up += np.einsum("kn,kna->na", push, weights)
                self._step(table, rows.ravel(), ((push * axis).ravel() for axis in by_axis), rate)
            change = np.ascontiguousarray(up[:, :-1].T, np.float64)
            for k, rows in enumerate(before):
                self._step(k, rows, change, rate)


def train(documents: DataFrame, known: Vocabulary) -> LogBilinear:
    """Train on all texts; the driver receives one set of parameters, whatever the corpus size."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = LogBilinear(shared.value), 0
        for batch in pieces(batches, "text"):
            hashes, endings, first = tokens(batch.column("text"))
            vectors, _ = look_up(shared.value, hashes, endings)
            model.learn(model.history(vectors, first), vectors)
            seen += len(vectors)
        if seen:
            flat = np.concatenate([p.ravel() for p in model.parameters()]) * np.float32(seen / shared.value.tokens)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], names=["at", "value"])

    found = documents.select("text").mapInArrow(run, "at int, value float").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    model = LogBilinear(known)
    if found.num_rows:
        flat = np.empty(found.num_rows, np.float32)
        flat[found["at"].to_numpy()] = found["value"].to_numpy()
        for p in model.parameters():
            p[...], flat = flat[: p.size].reshape(p.shape), flat[p.size :]
    return model


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``id, text``.

    ``training`` has ``text``.  A text's tokens are its words (runs of bytes other than
    ASCII white space, A-Z lower-cased) and one end token; a null text has only that.
    ``score`` is the model's log10 probability of the text and ``base_score`` that of
    independent words by smoothed frequency.  ``n_known`` tokens occur in the training
    text, which has ``train_tokens``.  Ids must be unique.
    """
    counts = stored(word_counts(training), "word-counts")
    known = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast((known, train(training, known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        # Smoothed share of a word among those of its vector, without the word's own count.
        of_vector = np.where(known.alone, 0.0, np.log10(known.sums + 0.5 * (known.kinds + 1)))
        for batch in pieces(batches, "text"):
            hashes, endings, first = tokens(batch.column("text"))
            vectors, count = look_up(known, hashes, endings)
            own = np.where(count > 0, np.log10(count + 0.5), 0.0)
            likely = model.log_probabilities(model.history(vectors, first), vectors) / np.log(10)
            rare = np.flatnonzero((count == 0) & (hashes != END_WORD))
            score = likely - of_vector[vectors] + np.where(known.alone[vectors], 0.0, own)
            own[(count == 0) & (hashes == END_WORD)] = np.log10(0.5)
            begin = first[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(first)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), begin)),
                    pa.array(np.add.reduceat(own, begin)),
                    pa.array(np.add.reduceat(score.astype(np.float64), begin)),
                    pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32), pa.array(signed(hashes[rare]))),
                ],
                names=["id", "n_tokens", "n_known", "own", "score", "rare"],
            )

    id_type = documents.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, own double, score double, rare array<long>"
    parts = stored(documents.select("id", "text").mapInArrow(run, schema), "scored")
    # Words that are not at hand get their counts from the full table.
    rare = (
        parts.select("id", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("id")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("found"))
    )
    more = F.coalesce("more", F.lit(0.0))
    base = F.lit(float(np.log10(known.tokens + 0.5 * (known.distinct + 1))))
    return parts.join(rare, "id", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("own") + more - F.col("n_tokens") * base).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from four of five folds."""
    documents = one_row_per_id(read_table(spark, folder, "documents"), "doc_id", "text").withColumnRenamed("doc_id", "id")
    held_out = fold("id", 5) == 1
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), *scored.columns[1:])
