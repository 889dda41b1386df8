"""Published declared edges that follow changes of the dependencies and stages.

The table's folder holds ``dependencies``, ``stages`` and ``edges``, each with
one ``batch_id=<n>`` folder per change batch that says how many copies of a
row the batch added or took away. Nothing written earlier is rewritten.

A batch depends only on the batches before it and overwrites its own folders,
so applying it again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from edgewise.operators import edge_counts as C
from edgewise.operators.edges import DEPENDENCY_COLUMNS
from edgewise.schemas import EDGE_COLUMNS
from edgewise.session import materialize
from edgewise.sources.tables import read_written

_COLUMNS = {"dependencies": DEPENDENCY_COLUMNS, "stages": C.STAGE_COLUMNS, "edges": EDGE_COLUMNS}


def _copies(spark: SparkSession, table: str, part: str, before: int | None = None) -> DataFrame:
    """What the batches, or those before one of them, have written to a part of the table."""
    schema = StructType([StructField(name, StringType()) for name in _COLUMNS[part]])
    rows = read_written(spark, f"{table}/{part}", schema.add("copies", LongType()).add("batch_id", LongType()))
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def update_declared_edges(dependencies: DataFrame, stages: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Apply one batch of changes; returns the edges it ``added`` or ``removed``, named in column ``change``.

    Both inputs hold whole rows of their tables with a column ``change``,
    ``inserted`` or ``deleted``. A deleted row must be one that is there; if
    it was there twice, the other copy still counts. Batches are applied in
    ascending order of ``batch_id``, from 0.
    """
    spark = dependencies.sparkSession

    def write(rows: DataFrame, part: str) -> DataFrame:
        path = f"{table}/{part}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    new_dependencies = write(C.dependency_copies(dependencies), "dependencies")
    new_stages = write(C.stage_copies(stages), "stages")
    old_dependencies = _copies(spark, table, "dependencies", batch_id)
    old_stages = C.total(_copies(spark, table, "stages", batch_id))
    offers = materialize(C.stage_offers(old_stages))
    later = C.stage_offers(C.total(old_stages, new_stages))
    changed_offers = materialize(C.total(later, offers.withColumn("copies", -F.col("copies"))))
    delta = C.total(
        C.edge_copies(new_dependencies, offers),
        C.edge_copies(old_dependencies.unionByName(new_dependencies), changed_offers),
    )
    return C.changed_edges(_copies(spark, table, "edges", batch_id), write(delta, "edges"))


def publish_declared_edges(dependencies: DataFrame, stages: DataFrame, table: str) -> DataFrame:
    """Publish the edges of whole tables as the first batch, and return them."""
    everything = F.lit(C.INSERTED)
    update_declared_edges(dependencies.withColumn("change", everything), stages.withColumn("change", everything), table, 0)
    return read_declared_edges(dependencies.sparkSession, table)


def read_declared_edges(spark: SparkSession, table: str) -> DataFrame:
    """The declared edges after every batch applied so far."""
    return C.total(_copies(spark, table, "edges")).where("copies > 0").select(*EDGE_COLUMNS)
