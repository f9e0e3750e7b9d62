"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept, and the folder with the other tables; its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import materialize, temporary_tables
from feedtally.llm import mixing, near_texts, packing, secret_scan, toxicity
from feedtally.llm.queries import turn_weights
from feedtally.sources.tables import read_table

# Near copies share at least this percentage of their five-word shingles.
ALIKE = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, does not reject."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scored = toxicity.score(rows, toxicity.fit(docs, read_table(spark, folder, "labels")))
    return scored.where("toxicity < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, and all rows that have none.

    The row with the smallest doc_id stays. Rows are told apart by a number of their own, as a
    doc_id can be null or repeated.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "number")
    found = near_texts.near_duplicates(rows.select(order.alias("doc_id"), F.col("row.text").alias("text")), percent=ALIKE)
    return rows.join(found.where("not kept").select("doc_id.number"), "number", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts and ``n_chars`` to match."""
    found = secret_scan.find(docs.select("text", F.struct("*").alias("row")), mask="[SECRET]")
    masked = found.select("row", "masked", (F.size("secrets") > 0).alias("hit"))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.col("hit"), F.char_length("masked").cast("long")).otherwise(F.col("row.n_chars"))}
    return masked.select(*(changed.get(x, F.col("row")[x]).alias(x) for x in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them; of one for each source, the last time only the first words."""
    rows = docs.select("doc_id", "source", "text", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mixed = mixing.repeated(mixing.mix(rows, turn_weights(docs)))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("part") > 0, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return mixed.select(*(changed.get(x, F.col("row")[x]).alias(x) for x in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their places in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``folder`` and returns the packed pieces.

    Each stage's result stays in the shared folder; the tables it used on the way are deleted.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
