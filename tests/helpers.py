from pyspark.sql import Row

from edgewise import schemas

DEP_COLS = schemas.OBJECT_DEPENDENCIES.fieldNames()
STAGE_COLS = schemas.STAGES.fieldNames()
HISTORY_COLS = schemas.ACCESS_HISTORY.fieldNames()
CATALOG_COLS = schemas.CATALOG_ENTITIES.fieldNames()


def dep(ref_db, ref_sch, ref_name, ref_dom, tgt_db, tgt_sch, tgt_name, tgt_dom, dep_type="BY_NAME"):
    return dict(
        referenced_database=ref_db, referenced_schema=ref_sch, referenced_object_name=ref_name,
        referenced_object_id=1, referenced_object_domain=ref_dom, referencing_database=tgt_db,
        referencing_schema=tgt_sch, referencing_object_name=tgt_name, referencing_object_id=2,
        referencing_object_domain=tgt_dom, dependency_type=dep_type,
    )


def stage(catalog, schema, name, url, deleted=None):
    return dict(
        stage_id=1, stage_name=name, stage_schema_id=1, stage_schema=schema, stage_catalog_id=1,
        stage_catalog=catalog, stage_url=url, stage_region=None, stage_type="External Named",
        stage_owner="LOADER", created=None, last_altered=None, deleted=deleted,
    )


def access(src, dst, query="q1", user="u1", ts=None):
    import datetime as dt

    return dict(
        query_id=query, query_start_time=ts or dt.datetime(2026, 10, 1, 12, 0), user_name=user,
        source_object_id=None, source_object_name=src, source_object_domain="Table",
        modified_object_id=None, modified_object_name=dst, modified_object_domain="Table",
    )


def entity(guid, type_name, qualified_name, name="n", inputs=None, outputs=None):
    import datetime as dt

    return dict(
        guid=guid, type_name=type_name, qualified_name=qualified_name, name=name,
        create_time=dt.datetime(2026, 1, 1), created_by="scanner", inputs=inputs, outputs=outputs,
    )


def frame(spark, rows, schema):
    return spark.createDataFrame([Row(**r) for r in rows] if rows else [], schema)


def deps_df(spark, rows):
    return frame(spark, rows, schemas.OBJECT_DEPENDENCIES)


def stages_df(spark, rows):
    return frame(spark, rows, schemas.STAGES)


def history_df(spark, rows):
    return frame(spark, rows, schemas.ACCESS_HISTORY)


def catalog_df(spark, rows):
    return frame(spark, rows, schemas.CATALOG_ENTITIES)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
