"""Mixing sources of documents to target weights, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..config import materialize

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 16


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with ``target``: what the mix takes of each.

    The sum of all sizes is shared by weight. A source never gives more than ``most`` times its
    size; what it can't give is shared again among the others by weight until none is above. The
    order in which sources reach their limit is that of limit per weight, so running sums over one
    row per source find the level at which the rest fits.
    """
    limit = most * F.col("source_size")
    order = W.orderBy(limit / F.col("weight"), F.col("source").isNotNull(), "source")
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levelled = sources.withColumn("place", F.row_number().over(order)).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct("place", "level"))
    levelled = levelled.withColumn("fits", F.min(fits).over(everything)["level"])
    share = F.least(limit.cast("double"), F.col("fits") * F.col("weight"))
    return levelled.withColumn("target", F.coalesce(share, limit.cast("double"))).drop("place", "level", "fits")


def mix(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size, target, copies, part``: how often the mix takes each document.

    ``docs`` has ``doc_id, source, size`` and any other columns; ``weights`` has ``source, weight``
    with a positive weight for every source, null included. A document is taken whole ``copies``
    times, and ``part`` of its size more.

    Every document of a source is taken as often as the target holds the source. For the rest,
    documents are taken in the order of a seeded hash up to the one that fills the target, of which
    a part is taken. Bucket sums and then the hashes of one bucket for each source find that
    document, and the few figures of each source are joined back in ``SALTS`` copies, so no task sees a
    whole source. Reruns agree. Repeated rows share a hash and are taken
    alike; documents of size 0 are never partly taken. Columns of ``docs`` that are named like a new
    one are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "part").withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_bucket", F.shiftright("_turn", 52))
    sums = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("held"))
    sources = sums.groupBy("source").agg(F.sum("held").alias("source_size"))
    sources = _joined(sources, weights)
    goal = F.round("target").cast("long")
    sources = targets(sources, most).withColumns({
        "_whole": F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0)),
        "rest": F.coalesce(F.try_mod(goal, F.col("source_size")), F.lit(0))})
    running = F.sum("held").over(W.partitionBy("source").orderBy("_bucket"))
    filling = _joined(sums.withColumn("upto", running), sources.select("source", "rest"))
    filling = filling.where("upto > rest and upto - held <= rest").select("source", "_bucket", (F.col("rest") - F.col("upto") + F.col("held")).alias("left"))
    hashes = docs.groupBy("source", "_bucket", "_turn").agg(F.sum("size").alias("held"))
    hashes = _joined(hashes, filling, "_bucket").withColumn("upto", F.sum("held").over(W.partitionBy("source").orderBy("_turn")))
    last = hashes.where("upto > left and upto - held <= left").select(
        "source", F.col("_turn").alias("_last"), ((F.col("left") - F.col("upto") + F.col("held")) / F.col("held")).alias("_share"))
    plan = _joined(sources.select("source", "source_size", "target", "_whole"), last, how="left")
    plan = materialize(plan.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "source-plan")
    taken = _joined(docs.withColumn("_salt", F.pmod("_turn", F.lit(SALTS)).cast("int")), plan, "_salt")
    return taken.withColumn("copies", F.col("_whole") + F.coalesce((F.col("_turn") < F.col("_last")).cast("int"), F.lit(0))).withColumn(
        "part", F.when(F.col("_turn") == F.col("_last"), F.floor(F.col("size") * F.col("_share"))).otherwise(0)).drop(
        "_turn", "_bucket", "_salt", "_last", "_share", "_whole")


def _joined(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """An equality join on source, where null equals null, and on further columns."""
    renamed = right.withColumnsRenamed({x: f"_right_{x}" for x in ("source", *also)})
    same = left["source"].eqNullSafe(renamed["_right_source"])
    for x in also:
        same &= left[x] == renamed[f"_right_{x}"]
    return left.join(renamed, same, how).drop(*(f"_right_{x}" for x in ("source", *also)))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each text ``copies`` times, and once more its first ``part`` words."""
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), "")
    texts = F.when(F.col("part") > 0, F.concat(F.array_repeat(F.lit(None).cast("string"), F.col("copies").cast("int")), F.array(head)))
    texts = F.coalesce(texts, F.array_repeat(F.lit(None).cast("string"), F.col("copies").cast("int")))
    return mixed.withColumn("_head", F.explode(texts)).withColumn("text", F.coalesce("_head", "text")).drop("_head")
