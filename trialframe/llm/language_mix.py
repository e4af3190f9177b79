"""Language identification as the inference of a mixture.

A document may hold several languages.  Each word gets a likelihood under every
language from the frequencies of its byte trigrams.  Expectation-maximisation
estimates the share of each language in the document's words, and a penalised
likelihood decides how many languages the document has: a language is only
added if it explains the words better by more than its cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import fold, read_table
from trialframe.llm.text import _LOWER, pieces, text_buffer, words

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, one row per language."""

    names: list[str]
    logs: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte with its two neighbours, lower-cased."""
    low = _LOWER[data].astype(np.uint32)
    code = low * np.uint32(65536)
    code[1:] += low[:-1] * np.uint32(256)
    code[:-1] += low[1:]
    return ((code * np.uint32(2654435769)) >> np.uint32(17)).astype(np.int32)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in pieces(batches, "text"):
        data, offsets = text_buffer(batch.column("text"))
        grams = _trigrams(data)
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            one = np.bincount(grams[offsets[i] : offsets[i + 1]], minlength=BUCKETS)
            sums[lang] = sums[lang] + one if lang in sums else one
    for lang, found in sums.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
            names=["lang", "bucket", "n"],
        )


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn trigram frequencies from all rows of ``text, lang`` in which neither is null.

    The driver receives one number per language and bucket, whatever the corpus size.
    """
    counts = (
        documents.select("text", "lang")
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(_counts, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sorted(set(counts["lang"].to_pylist()))
    logs = np.full((len(names), BUCKETS), 0.5)
    row = np.searchsorted(np.array(names), np.array(counts["lang"].to_pylist())) if names else []
    logs[row, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(names, np.log(logs / logs.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(likely: np.ndarray, first: np.ndarray, sizes: np.ndarray, shares: np.ndarray, steps: int):
    """Expectation-maximisation for many documents at once.

    ``likely`` holds a row of likelihoods per word; ``first`` and ``sizes`` part the
    words into documents.  Returns the shares and the log-likelihood per document.
    """
    for step in range(steps + 1):
        part = likely * np.repeat(shares, sizes, axis=0)
        total = np.maximum(part.sum(axis=1, keepdims=True), np.float32(1e-30))
        if step == steps:
            return shares, np.add.reduceat(np.log(total[:, 0]), first)
        part /= total
        shares = np.add.reduceat(part, first, axis=0) / sizes[:, None].astype(np.float32)


def infer_shares(model: LanguageModel, texts: pa.Array, steps: int = 8, cost: float = 2.0) -> np.ndarray:
    """The share of each language in each text's words; all 0 for a text without words."""
    data, offsets = text_buffer(texts)
    starts, ends, word = words(data, offsets)
    out = np.zeros((len(texts), len(model.names)), np.float32)
    sizes = np.diff(word)
    full = np.flatnonzero(sizes)
    if not len(full) or not model.names:
        return out
    first, sizes = word[:-1][full], sizes[full]
    grams = _trigrams(data)
    edges = np.stack([starts, ends], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(data) else edges
    # Neighbouring trigrams overlap, so a word counts as a third of their sum.
    logs = np.stack([np.add.reduceat(row[grams], edges)[::2] for row in model.logs], axis=1) / np.float32(3)
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(logs - top)
    langs = len(model.names)
    shares, _ = _shares(likely, first, sizes, np.full((len(full), langs), 1 / langs, np.float32), steps)
    order = np.argsort(-shares, axis=1, kind="stable")
    best = np.full(len(full), -np.inf)
    for k in range(1, langs + 1):
        price = cost * (k - 1) * np.log(sizes + 1)
        # No fit is above 0, so more languages cannot win where their price alone is too high.
        open_ = np.flatnonzero(best < -price)
        if not len(open_):
            break
        if len(open_) < len(full):
            likely = likely[np.repeat(best < -price, sizes)]
            full, sizes, shares, order, best, price = (x[open_] for x in (full, sizes, shares, order, best, price))
            first = np.cumsum(sizes) - sizes
        # The k most frequent languages, with the others ruled out.
        start = np.zeros_like(shares)
        np.put_along_axis(start, order[:, :k], np.maximum(np.take_along_axis(shares, order[:, :k], axis=1), 1e-3), axis=1)
        start /= start.sum(axis=1, keepdims=True)
        fitted, fit = _shares(likely, first, sizes, start, steps if k > 1 else 0)
        fit = fit - price
        better = fit > best
        best[better] = fit[better]
        out[full[better]] = fitted[better]
    return out


def _by_text(result: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function of the text alone, so that other columns never leave Spark.

    Several of them on one text column share a Python process and one copy of the text.
    """

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [result(piece.column("text")) for piece in pieces([batch], "text")]
        return pa.concat_arrays(parts) if parts else result(texts)

    return F.arrow_udf(run, returns)


FOUND = "struct<lang_pred: string, score: double, languages: map<string, double>>"


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred, score, languages`` to every row.

    ``languages`` maps each language found to its share of the words, ``lang_pred``
    is the one with the largest share and ``score`` that share.  Texts that are null
    or have no letter, and all texts if no language was learned, get ``und`` with
    score 0 and no languages.  Existing columns of these names are replaced.
    """
    added = ["lang_pred", "score", "languages"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def infer(texts: pa.Array) -> pa.Array:
        names = np.array(shared.value.names, object)
        shares = infer_shares(shared.value, texts)
        found = shares.max(axis=1, initial=0.0)
        best = [names[i] if s > 0 else UNKNOWN for i, s in zip(shares.argmax(axis=1), found, strict=True)] if len(names) else [UNKNOWN] * len(found)
        maps = [[(str(names[j]), float(s[j])) for j in np.flatnonzero(s)] for s in shares]
        return pa.StructArray.from_arrays(
            [
                pa.array(best, pa.string()),
                pa.array(np.minimum(found, 1.0).astype(np.float64)),
                pa.array(maps, pa.map_(pa.string(), pa.float64())),
            ],
            names=added,
        )

    # Spark repeats a deterministic function in every filter on its result.
    identify = _by_text(infer, FOUND).asNondeterministic()
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string, double>").alias("languages"))
    found = F.when(F.col(text_col).rlike(r"\p{L}"), F.col("_found")).otherwise(nothing)
    rows = documents.drop(*added).select("*", identify(text_col).alias("_found"))
    return rows.select("*", *[found[c].alias(c) for c in added]).drop("_found")


def explained(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """How well the learned languages explain each text: about 1 for text in one of them, 0 for unseen letters.

    The mean log-likelihood of a text's trigrams, each in the language it fits best, on a
    scale from that of unseen trigrams to the least that text of a learned language is
    expected to have.  0 for a text without words.
    """
    data, offsets = text_buffer(texts)
    starts, ends, word = words(data, offsets)
    out = np.zeros(len(texts))
    full = np.flatnonzero(np.diff(word))
    if not len(full) or not model.names:
        return out
    grams = _trigrams(data)
    best = model.logs.max(axis=0)[grams]
    edges = np.stack([starts, ends], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(data) else edges
    total = np.add.reduceat(np.add.reduceat(best, edges, dtype=np.float64)[::2], word[:-1][full])
    length = np.add.reduceat(ends - starts, word[:-1][full])
    unseen = model.logs.min(axis=1).max()
    expected = (np.exp(model.logs) * model.logs).sum(axis=1).min()
    out[full] = np.clip((total / length - unseen) / max(expected - unseen, 1e-6), 0, 1)
    return out


def with_fit(documents: DataFrame, model: LanguageModel, name: str, text_col: str = "text") -> DataFrame:
    """Add the column ``name``: how well the learned languages explain the text (see :func:`explained`)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fit = _by_text(lambda texts: pa.array(explained(shared.value, texts)), "double")
    return documents.withColumn(name, fit(text_col))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three of four folds."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")
