"""The operators applied to stored tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import materialize
from ..sources.tables import read_table
from . import languages, mixing, near_texts, near_vectors, packing, personal_data, quality_grades, quality_rules, secret_scan, spans, toxicity, whitening


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_texts.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near copies of each other, and which one of each group to keep."""
    return near_vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, access keys and other secrets."""
    found = secret_scan.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(column.alias(name) for name, column in spans.digest(F.col("secrets"), secret_scan.BASE_KINDS).items()))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold email and IP addresses, card and phone numbers."""
    found = personal_data.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(column.alias(name) for name, column in spans.digest(F.col("personal_data"), personal_data.KINDS).items()))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document; sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = materialize(docs, "document-sizes")
    return mixing.mix(docs, turn_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def turn_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return docs.select("source").distinct().withColumn("weight", (turn - 1) % 3 + 1)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with what they measure."""
    return quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def expected_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade and whether to select it.

    Ratings give three grades: 0 for poor texts, 1 for good but toxic ones and 2 for the others.
    """
    labels = read_table(spark, folder, "labels")
    ratings = labels.select("doc_id", F.expr("case when quality = 0 then 0 when quality = 1 then 2 - coalesce(toxic, 0) end").alias("grade"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    graded = quality_grades.grade(docs, quality_grades.fit(docs, ratings))
    return graded.select("doc_id", "expected_grade", "tail", (F.col("tail") >= 0.5).alias("kept"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components, one row for each vector and component."""
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    shares = F.array(*(F.lit(x) for x in model.explained)) if model else F.array()
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))
