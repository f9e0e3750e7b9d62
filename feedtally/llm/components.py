"""Connected components of links, as Spark jobs over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize


PARTS = 16


def spread_join(rows: DataFrame, facts: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each ``key``.

    A key's rows are dealt to ``PARTS`` tasks by a hash of ``by``, as one key may hold most of them.
    """
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    return dealt.join(facts.withColumn("_part", number), [key, "_part"], how).drop("_part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that links reach. Each pass ties every node's neighbours to
    the smallest of them, first the larger neighbours and then the smaller ones, until the links
    form stars; that takes a number of passes that grows with the logarithm of the longest chain.
    A node's neighbours are never gathered: a pass takes minimums and joins them back.
    """
    links = materialize(_ordered(links), "links")
    before = _state(links)
    while before[0]:
        links = materialize(_ordered(_tied(_tied(links, True), False)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger node ``a`` to the smaller ``b``, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) as decimal(38)))")).first())


def _tied(links: DataFrame, larger: bool) -> DataFrame:
    ends = links
    if larger:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = spread_join(ends, least, "a", "b")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    own = least.select("a", F.col("m").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionByName(own).where("a <> b")
