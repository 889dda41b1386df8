"""Declared schemas of the raw metadata tables and of the tables the library writes.

Reading with a declared schema keeps every job independent of how a file
happens to be typed, and lets the Parquet reader prune to the columns a plan
actually uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


OBJECT_DEPENDENCIES = StructType(
    _strings("referenced_database", "referenced_schema", "referenced_object_name")
    + [StructField("referenced_object_id", LongType(), True)]
    + _strings(
        "referenced_object_domain",
        "referencing_database",
        "referencing_schema",
        "referencing_object_name",
    )
    + [StructField("referencing_object_id", LongType(), True)]
    + _strings("referencing_object_domain", "dependency_type")
)

STAGES = StructType(
    [
        StructField("stage_id", LongType(), True),
        StructField("stage_name", StringType(), True),
        StructField("stage_schema_id", LongType(), True),
        StructField("stage_schema", StringType(), True),
        StructField("stage_catalog_id", LongType(), True),
        StructField("stage_catalog", StringType(), True),
        StructField("stage_url", StringType(), True),
        StructField("stage_region", StringType(), True),
        StructField("stage_type", StringType(), True),
        StructField("stage_owner", StringType(), True),
        StructField("created", TimestampType(), True),
        StructField("last_altered", TimestampType(), True),
        StructField("deleted", TimestampType(), True),
    ]
)

ACCESS_HISTORY = StructType(
    [
        StructField("query_id", StringType(), True),
        StructField("query_start_time", TimestampType(), True),
        StructField("user_name", StringType(), True),
        StructField("source_object_id", LongType(), True),
        StructField("source_object_name", StringType(), True),
        StructField("source_object_domain", StringType(), True),
        StructField("modified_object_id", LongType(), True),
        StructField("modified_object_name", StringType(), True),
        StructField("modified_object_domain", StringType(), True),
    ]
)

ENTITY_LINK = StructType(_strings("guid", "type_name", "qualified_name"))

ACCESS_ARRIVALS = StructType(_strings("query_id") + [StructField("arrived_at", TimestampType(), True)])

CATALOG_ENTITIES = StructType(
    _strings("guid", "type_name", "qualified_name", "name")
    + [
        StructField("create_time", TimestampType(), True),
        StructField("created_by", StringType(), True),
        StructField("inputs", ArrayType(ENTITY_LINK, True), True),
        StructField("outputs", ArrayType(ENTITY_LINK, True), True),
    ]
)

# The ten columns of the lineage view, in their published order.
EDGE_COLUMNS = [
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
    "referenced_object_domain",
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
    "referencing_object_domain",
    "stage_url",
    "dependency_type",
]

LINEAGE_EDGES = StructType(_strings(*EDGE_COLUMNS))

# The six name columns that identify an edge between two objects.
EDGE_KEY = [
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
]

# A process's endpoint reference as the catalog's bulk API receives it.
ENTITY_REF = StructType(_strings("guid", "name", "type_name", "qualified_name", "create_time"))

PROCESSES = StructType(
    _strings("guid", "type_name", "qualified_name", "name")
    + [
        StructField("inputs", ArrayType(ENTITY_REF, True), True),
        StructField("outputs", ArrayType(ENTITY_REF, True), True),
    ]
)

TABLE_SCHEMAS = {
    "object_dependencies": OBJECT_DEPENDENCIES,
    "stages": STAGES,
    "access_history": ACCESS_HISTORY,
    "access_arrivals": ACCESS_ARRIVALS,
    "catalog_entities": CATALOG_ENTITIES,
}
