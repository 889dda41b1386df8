"""Checking lineage edges against the nullability contract before they are published.

All columns must be strings. Only the source database, the source schema and
the stage URL may be NULL, and the URL column may be absent altogether. The
check is one aggregation over the edges, whatever their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from edgewise.schemas import EDGE_COLUMNS

NULLABLE_COLUMNS = ("referenced_database", "referenced_schema", "stage_url")
OPTIONAL_COLUMNS = ("stage_url",)
VALIDATED_COLUMNS = EDGE_COLUMNS + ["host"]


class LineageValidationError(ValueError):
    """The edge batch breaks the contract; the message names each offending column."""

    def __init__(self, message: str, violations: list[tuple[str, int | None]], report: list[Row] | None = None):
        super().__init__(message)
        self.report = report or []
        self.message = message
        self.violations = violations


def tag_host(edges: DataFrame, host: str) -> DataFrame:
    """Add the warehouse's host to every edge."""
    return edges.withColumn("host", F.lit(host))


def validation_report(edges: DataFrame) -> DataFrame:
    """One row per validated column: ``column_name``, ``null_rows``, ``nullable``, ``violation``.

    A missing or non-string column is a violation, except a missing stage URL,
    which reports NULL ``null_rows``.
    """
    spark = edges.sparkSession
    fields = {f.name: f.dataType for f in edges.schema.fields}
    present = [c for c in VALIDATED_COLUMNS if c in fields]
    counts = edges.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present]
    ) if present else spark.range(1).select()
    entries = []
    for c in VALIDATED_COLUMNS:
        nullable = c in NULLABLE_COLUMNS
        if c in fields:
            bad_type = not isinstance(fields[c], StringType)
            nulls = F.col(f"`{c}`")
            violation = F.lit(bad_type) | (F.lit(not nullable) & (nulls > 0))
        else:
            nulls = F.lit(None).cast("bigint")
            violation = F.lit(c not in OPTIONAL_COLUMNS)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                nulls.cast("bigint").alias("null_rows"),
                F.lit(nullable).alias("nullable"),
                violation.alias("violation"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))


def check_edges(edges: DataFrame) -> DataFrame:
    """Raise :class:`LineageValidationError` when any column breaks the contract.

    The report is a handful of rows, so it is fetched to the driver; the edges
    themselves never are. Returns the report on success; the error carries it too.
    """
    report = validation_report(edges)
    rows = report.collect()
    types = dict(edges.dtypes)

    def fault(column: str, nulls: int | None) -> str:
        kind = types.get(column)
        return "missing" if kind is None else f"{nulls} NULL rows" if kind == "string" else f"{kind}, not a string"

    violations = [(r["column_name"], r["null_rows"]) for r in rows if r["violation"]]
    if violations:
        detail = ", ".join(f"{name} ({fault(name, n)})" for name, n in violations)
        raise LineageValidationError(f"lineage edges break the schema contract: {detail}", violations, rows)
    return edges.sparkSession.createDataFrame(rows, report.schema)


def _required(edges: DataFrame) -> list[str]:
    return [c for c in VALIDATED_COLUMNS if c not in NULLABLE_COLUMNS and c in edges.columns]


def quarantine_reason(edges: DataFrame):
    """Names of the row's NULL required columns, in view order then host, joined by ','."""
    return F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in _required(edges)]
    )


def split_quarantine(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row-level validation: (good rows unchanged, distinct bad rows with a ``reason``).

    Good and bad rows together are exactly the input rows.
    """
    bad_cond = reduce(lambda a, c: a | F.col(c).isNull(), _required(edges), F.lit(False))
    good = edges.where(~bad_cond)
    bad = edges.where(bad_cond).distinct().withColumn("reason", quarantine_reason(edges))
    return good, bad
