"""A SparkSession configured for the reports (used by the command line and tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "feedtally"):
    """Adaptive execution on, UI off, UTC session time zone.

    Without ``master`` the master comes from ``spark-submit`` or the defaults, falling back
    to ``local[*]``.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    elif not SparkSession.getActiveSession():
        from pyspark import SparkConf

        if not SparkConf().contains("spark.master"):
            builder = builder.master("local[*]")
    return (
        builder.appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
