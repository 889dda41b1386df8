"""The tables of a document collection, one Parquet dataset each in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.session import fresh_dir
from edgewise.sources.tables import table_path

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEAN_UP = "spark.sql.shuffleDependency.fileCleanup.enabled"


def short_batches(spark: SparkSession) -> None:
    """Hand Python a thousand texts at a time instead of Spark's default number, unless the session sets its own."""
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(table_path(root, name))


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in a table; sets how many groups or blocks a job deals its rows to."""
    short_batches(docs.sparkSession)
    return docs.selectExpr(f"coalesce(sum(octet_length(`{text}`)), 0)").first()[0]


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it from there.

    Later steps survive lost executors without repeating earlier ones. The
    shuffle files behind the result have served their purpose once it is
    written, so Spark is asked to delete them at once.
    """
    short_batches(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    path = fresh_dir(df.sparkSession, label)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
