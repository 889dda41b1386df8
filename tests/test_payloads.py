import glob
import json

import pytest
from pyspark.sql import functions as F

from edgewise import jobs
from edgewise.operators.edges import create_lineage_view, order_edges
from edgewise.schemas import CATALOG_ENTITIES, EDGE_COLUMNS
from helpers import entity, frame


def processes(spark, count):
    """Made-up processes, one link at either end."""
    def end(name):
        return [{"guid": f"g-{name}", "type_name": "snowflake_table", "qualified_name": f"snowflake://h/{name}"}]

    rows = [entity(f"p{i}", "Process", f"q{i}", f'n "{i}" é', end(f"a{i}"), end(f"b{i}")) for i in range(count)]
    return frame(spark, rows, CATALOG_ENTITIES).repartition(4)


def names(texts):
    return sorted(e["attributes"]["qualifiedName"] for text in texts for e in json.loads(text)["entities"])


def test_named_view_has_ten_columns_in_order(spark, data_dir):
    view = jobs.lineage_view(spark, f"{data_dir}/sf0.001")
    published = spark.sql("SELECT * FROM lineage_edges")
    assert published.columns == list(EDGE_COLUMNS) and len(EDGE_COLUMNS) == 10
    assert published.count() == view.count() > 0
    create_lineage_view(view.limit(3).withColumn("more", F.lit(1)), "some_edges")
    assert spark.table("some_edges").columns == list(EDGE_COLUMNS)


def test_ordered_edges_are_sorted(spark):
    rows = [(d, s, n) + ("x",) * 7 for d in ("B", "a", "A") for s in ("2", "10") for n in ("é", "z", "Z")]
    edges = spark.createDataFrame(rows[::-1], ", ".join(f"{c} string" for c in EDGE_COLUMNS)).repartition(5)
    assert [tuple(r[:3]) for r in order_edges(edges).collect()] == sorted(r[:3] for r in rows)
