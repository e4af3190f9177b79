"""From raw documents to a training mix, in five stages.

Every stage takes the documents that the one before kept and returns them with the
same columns; the last returns them in training order.  ``run`` writes each stage's
result to the shared output folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.language_mix import UNKNOWN, fit_languages, identify_languages, with_fit
from trialframe.llm.mixing import fading_schedule, training_mix
from trialframe.llm.parity_join import near_duplicates
from trialframe.llm.phrase_index import contaminated, contamination
from trialframe.llm.repeats import remove_repeats
from trialframe.llm.tables import broadcast_if_small, one_row_per_id, read_table, stored, workspace


# Text in a learned language scores near 1 and text in another script near 0.
LEAST_FIT = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a known language; mixtures of known languages stay.

    A missing ``lang`` is filled in with the main language of the text.
    """
    model = fit_languages(docs)
    # The columns are kept in one, so that no name clashes with those added.
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    # In this order Spark computes both in one pass over the texts.
    found = identify_languages(with_fit(rows, model, "fit"), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") >= LEAST_FIT)).select(
        *[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = one_row_per_id(docs, "doc_id", *[c for c in docs.columns if c != "doc_id"])
    # Fewer documents go than stay, and a short list of ids spares a shuffle of the texts.
    copies = near_duplicates(rows).where("doc_id != component_id").select("doc_id")
    return rows.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


# Read one sign per byte: the end of a character at the start, or its beginning at the end.
BROKEN = r"^[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"


def _whole_characters(kept: Column, spans: Column) -> Column:
    """The text that is left when ``spans`` are cut out, without the characters that a cut has broken."""
    start = F.struct(F.lit(0).alias("gone"), F.array().cast("array<int>").alias("cuts"))

    def step(state: Column, span: Column) -> Column:
        gone = state["gone"] + span["end"] - span["start"]
        return F.struct(gone.alias("gone"), F.concat(state["cuts"], F.array(span["start"] - state["gone"])).alias("cuts"))

    def piece(begin: Column, end: Column) -> Column:
        signs = F.decode(F.substring(kept, begin + 1, end - begin), "ISO-8859-1")
        return F.encode(F.regexp_replace(signs, BROKEN, ""), "ISO-8859-1").cast("string")

    cuts = F.aggregate(spans, start, step)["cuts"]
    pieces = F.zip_with(F.concat(F.array(F.lit(0)), cuts), F.concat(cuts, F.array(F.length(kept))), piece)
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(kept.cast("string"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents of which nothing is left go."""
    text = _whole_characters(F.col("kept"), F.col("spans"))
    cleaned = remove_repeats(docs).where("n_bytes = 0 OR length(kept) > 0").select("doc_id", text.alias("text"))
    rest = docs.drop("text", "n_chars")
    return (
        rest.join(cleaned, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
    )


def drop_test_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    # Only exact phrases count, so none with gaps are looked for.
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"), gap=0)
    drop = broadcast_if_small(found.where(contaminated()).select("doc_id"))
    return docs.join(drop, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every reading of a document in training order, with the words to read of it.

    Adds ``position`` and ``words``, which replace columns of these names.
    """
    with workspace(spark, "mix"):
        mixed = training_mix(docs, fading_schedule(docs)).select("doc_id", F.inline("copies"))
        readings = stored(mixed, "readings", keep=True)
    # Written before it is sorted: the sort reads its input twice, and the files of the join can go.
    joined = stored(docs.drop("position", "words").join(broadcast_if_small(readings), "doc_id"), "mix")
    return joined.orderBy("position", "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("test_text", drop_test_text),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark, name):
            docs = stored(stage(spark, docs, sf_dir), name, keep=True)
    return docs
