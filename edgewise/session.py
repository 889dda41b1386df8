"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest measured size that the jobs broadcast; a larger side is shuffled.
BROADCAST_BYTE_LIMIT = 32 << 20
# Links that every task holds may take so many times that.
PACKED_LINKS_LIMIT = 4


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "edgewise"
) -> SparkSession:
    """A session for running the jobs on one machine (tests, notebooks, small warehouses).

    On a cluster, build the session the usual way and set ``spark.checkpoint.dir``
    to shared storage; the jobs read it from there.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    When the session runs in local mode and names no folder, one is created
    under the machine's temp folder; a cluster session must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="edgewise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all rows together, strings at their real length, stay within the broadcast limit."""
    strings = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row_size = sum(strings, F.lit(16 * len(df.columns)))
    return (df.agg(F.sum(row_size.cast("bigint"))).first()[0] or 0) <= BROADCAST_BYTE_LIMIT


def fits_packed(links: DataFrame) -> bool:
    """Whether links can go to every task in packed form, eight bytes for each."""
    return links.count() * 8 <= PACKED_LINKS_LIMIT * BROADCAST_BYTE_LIMIT


def lookup_side(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """``df`` as the side that a far larger one looks up: broadcast if it, or ``like``, is measured to be small.

    Otherwise both sides are sorted. Spark can't tell how many rows a Python
    function returns, and would else broadcast the larger side.
    """
    return F.broadcast(df) if fits_broadcast(df if like is None else like) else df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint when its measured size allows it; otherwise unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut the plan's lineage by writing it to the shared folder and reading it from there.

    Later actions read the written copy, so they see the same rows even when
    the inputs change or an executor is lost. Spark sizes the copy by its
    files. A checkpoint would keep the estimate of the plan behind it, which
    each join multiplies, so that planning slows down from round to round.
    """
    path = fresh_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
