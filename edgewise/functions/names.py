"""Column expressions that name warehouse objects and lineage processes.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors. A NULL database or schema prints as ``None``, the way
the catalog's earlier entities were named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgewise.functions import rules

PROCESS_NAME_START = "Snowflake custom ingestion from "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_piece(name: Column | str, n: int) -> Column:
    """Piece ``n`` (1-based) of a dotted name; a missing piece is the empty string."""
    return F.split_part(_c(name), F.lit("."), F.lit(n))


def piece_count(name: Column | str) -> Column:
    """Number of '.'-separated pieces: dots plus one."""
    c = _c(name)
    return (F.length(c) - F.length(F.replace(c, F.lit("."), F.lit(""))) + 1).cast("int")


def split_object_name(name: Column | str) -> tuple[Column, Column, Column]:
    """Database, schema and object name of ``DB.SCHEMA.NAME``; pieces after the third are ignored."""
    return name_piece(name, 1), name_piece(name, 2), name_piece(name, 3)


def unquote_identifier(piece: Column) -> Column:
    """Strip one pair of enclosing double quotes and read ``""`` inside them as ``"``."""
    quoted = (F.length(piece) >= 2) & piece.startswith('"') & piece.endswith('"')
    inner = F.substring(piece, F.lit(2), F.length(piece) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(piece)


def _printed(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def qualified_name(database, schema, name, domain, host) -> Column:
    """Catalog qualified name of a warehouse object.

    ``snowflake://{host}/databases/{db}/schemas/{schema}/{lower(domain)}s/{name}``,
    with ``@`` before the name when the domain is exactly ``STAGE``.
    """
    domain = _c(domain)
    host = F.lit(host) if isinstance(host, str) else host
    return F.concat(
        F.lit("snowflake://"),
        host,
        F.lit("/databases/"),
        _printed(_c(database)),
        F.lit("/schemas/"),
        _printed(_c(schema)),
        F.lit("/"),
        F.lower(domain),
        F.lit("s/"),
        F.when(domain == F.lit("STAGE"), F.lit("@")).otherwise(F.lit("")),
        _printed(_c(name)),
    )


def type_name(domain) -> Column:
    """Catalog type of a warehouse object: ``snowflake_{domain}`` lowered, blanks to ``_``,
    every ``materialized_`` removed (a materialized view is a ``snowflake_view``)."""
    lowered = F.lower(F.concat(F.lit("snowflake_"), _c(domain)))
    return F.replace(F.replace(lowered, F.lit(" "), F.lit("_")), F.lit("materialized_"), F.lit(""))


def display_name(database, schema, name) -> Column:
    """``database.schema.name`` in lower case."""
    return F.lower(
        F.concat(
            _printed(_c(database)), F.lit("."), _printed(_c(schema)), F.lit("."), _printed(_c(name))
        )
    )


def process_name(source_display: Column, target_display: Column) -> Column:
    return F.concat(
        F.lit(PROCESS_NAME_START), source_display, F.lit(" to "), target_display
    )


def process_qualified_name(source_qualified: Column, target_qualified: Column) -> Column:
    return F.concat(F.lit("snowflake_query_from_"), source_qualified, F.lit("_to_"), target_qualified)


def process_type(source_domain, target_domain) -> Column:
    """Stage loads get their own process type so the catalog can link a stage to a table."""
    is_stage = (_c(source_domain) == F.lit("STAGE")) | (_c(target_domain) == F.lit("STAGE"))
    return F.when(is_stage, F.lit(rules.STAGE_LOAD_PROCESS)).otherwise(F.lit(rules.PLAIN_PROCESS))


def stable_guid(type_name_col: Column, qualified_name_col: Column) -> Column:
    """A UUID-shaped id derived from the catalog key, so reruns and retries agree on it."""
    h = F.md5(F.concat_ws("\u0001", type_name_col, qualified_name_col))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def placeholder_guid(type_name_col: Column, qualified_name_col: Column) -> Column:
    """A temporary id for a not-yet-created entity: ``-`` followed by a UUID."""
    return F.concat(F.lit("-"), stable_guid(type_name_col, qualified_name_col))


def iso_text(ts) -> str:
    """A run timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff`` text, in UTC when the timestamp carries a zone."""
    if ts.tzinfo is not None:
        from datetime import timezone

        ts = ts.astimezone(timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")


def host_of(qualified_name_col: Column) -> Column:
    """The part after the first ``://`` up to the next ``/``; NULL without ``://``."""
    pos = F.instr(qualified_name_col, "://")
    rest = F.substring(qualified_name_col, pos + 3, F.lit(1 << 30))
    return F.when(pos > 0, F.substring_index(rest, "/", 1))
