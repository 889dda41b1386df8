"""Reading the warehouse metadata tables and the catalog snapshot.

Every table is read with its declared schema. Parquet pushes the filters the
jobs declare down to the scan and reads only the columns a plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgewise import schemas


def table_path(root: str, name: str) -> str:
    """Where a table lives under a folder holding one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_metadata(spark: SparkSession, kind: str, source: str) -> DataFrame:
    """Read one metadata table (``object_dependencies``, ``stages``, ``access_history``
    or ``catalog_entities``) from a Parquet path, or from a metastore table name."""
    schema = schemas.TABLE_SCHEMAS[kind]
    if "/" not in source and not source.endswith(".parquet"):
        return spark.table(source).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(source)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job appends to; no rows if it has not written any yet. Other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_published_edges(spark: SparkSession, source: str) -> DataFrame:
    """A lineage view that is already published, from a Parquet path or a metastore table name.

    Column names match in any letter case, other columns are left out, and
    repeated rows count once. A missing column stays missing, for the validation to report.
    """
    table = spark.read.parquet(source) if "/" in source else spark.table(source)
    found = {name.lower(): name for name in table.columns}
    present = [name for name in schemas.EDGE_COLUMNS if name in found]
    return table.select(*[F.col(f"`{found[name]}`").alias(name) for name in present]).distinct()


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """The data catalog as one snapshot table instead of a lookup per entity."""
    return read_metadata(spark, "catalog_entities", source)


@dataclass(frozen=True)
class Warehouse:
    """The three warehouse metadata tables lineage is derived from."""

    dependencies: DataFrame
    stages: DataFrame
    history: DataFrame


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(
        dependencies=read_metadata(spark, "object_dependencies", table_path(root, "object_dependencies")),
        stages=read_metadata(spark, "stages", table_path(root, "stages")),
        history=read_metadata(spark, "access_history", table_path(root, "access_history")),
    )


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(spark, table_path(root, "catalog_entities"))
