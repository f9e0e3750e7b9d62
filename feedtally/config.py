"""Where jobs keep what they write: a folder under the cluster's shared checkpoint folder.

Jobs that write tables, reports or streaming state place them under
``spark.checkpoint.dir``, the folder every executor can reach. The setting is read from the
session. Only on a local master with no setting does the library pick a fresh temporary
folder of its own, so that single-machine use works without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)
_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; sets one only on local masters."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="feedtally-")
        root = _LOCAL_FALLBACK[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder: reruns land in the same place."""
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/feedtally/{job}/{tag}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes on leaving what ``materialize`` wrote inside without ``keep``.

    For callers that store a result before they leave; results are lazy and read those tables.
    """
    paths: list[str] = []
    token = _TEMPORARY.set(paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in map(jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(conf).delete(path, True)


def _stage_path(spark: SparkSession, name: str, keep: bool = False) -> str:
    path = f"{checkpoint_root(spark)}/feedtally/stage/{name}-{uuid.uuid4().hex}"
    paths = _TEMPORARY.get()
    if paths is not None and not keep:
        paths.append(path)
    return path


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Writes ``df`` once as a parquet table under the shared folder and reads it back.

    This cuts the lineage after an expensive reduction: later actions, and recovery from a
    lost executor, read the written table instead of recomputing the scan. Each call gets a
    fresh folder, so concurrent jobs never share one. It stays, as the result reads it, unless the
    caller has opened ``temporary_tables`` and does not ask to ``keep`` it.
    """
    spark = df.sparkSession
    path = _stage_path(spark, name, keep)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def materialize_dealt(df: DataFrame, name: str, key: str, parts: int) -> DataFrame:
    """Like ``materialize``, for rows that already lie together by ``key``: later work on each key moves none of them.

    Spark knows this only of bucketed tables, and those only by name. So the table has a name until it is read.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, key).option("path", _stage_path(spark, name)).option("compression", "zstd").saveAsTable(table, format="parquet")
    dealt = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay
    return dealt
