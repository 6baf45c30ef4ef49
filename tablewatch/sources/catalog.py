"""Catalog tables and Parquet sinks.

Tables are addressed as ``schema.table``.  Writers here are the only code in
the library that changes storage; transformations elsewhere stay lazy.

A table that is replaced gets a new folder for every version.  Only when all files are
written is the catalog pointed at it, so a write that fails leaves the old rows as they
were, and the last replacement can be undone.  Old versions stay until their owner deletes
them.  Appends are made by one run at a time, see ``tablewatch.sources.claims``.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewatch.functions.columns import quote_identifier

#: How the folder of a table's version begins, and the table property that names the version before.
VERSION = "version-"
PREVIOUS = "tablewatch.previous"


def split_table_name(name: str) -> tuple[str | None, str]:
    """``schema.table`` → (schema, table); a bare name has no schema."""
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    if len(parts) == 2 and all(parts):
        return parts[0], parts[1]
    raise ValueError(f"not a table name: {name!r}")


def quoted_table(name: str) -> str:
    schema, table = split_table_name(name)
    return quote_identifier(table) if schema is None else f"{quote_identifier(schema)}.{quote_identifier(table)}"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name (``schema.table`` or a bare name)."""
    return spark.table(quoted_table(name))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a table resolves; errors other than "not found" propagate."""
    return spark.catalog.tableExists(quoted_table(name))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    schema, _ = split_table_name(name)
    if schema is None:
        return
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(schema)}"
    if location:
        ddl += f" LOCATION {_quoted_text(location)}"
    spark.sql(ddl)


def _quoted_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> bool:
    """Create a typed Parquet table (and its database) if absent, with the partitions its location holds.

    An existing table is left exactly as it is.  Returns True when the table
    was created.
    """
    ensure_database(spark, name)
    if table_exists(spark, name):
        return False
    ddl = f"CREATE TABLE IF NOT EXISTS {quoted_table(name)} ({_ddl_columns(schema)}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(quote_identifier(c) for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION {_quoted_text(location)}"
    spark.sql(ddl)
    if partition_by and location and _path_exists(spark, location, schema):
        spark.catalog.recoverPartitions(quoted_table(name))
    return True


def _path_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at existing Parquet data (an external table).

    An earlier external registration of the name is dropped first, which
    removes no files; a managed table of that name is an error.
    """
    ensure_database(spark, name)
    if table_exists(spark, name):
        kind = spark.catalog.getTable(quoted_table(name)).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table; refusing to re-register it")
        if same_location(table_location(spark, name) or "", path):
            spark.catalog.refreshTable(quoted_table(name))  # files may have come since
            return
        spark.sql(f"DROP TABLE {quoted_table(name)}")
    spark.catalog.createTable(quoted_table(name), path=path, source="parquet")


def save_as_external_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` and register it as external table ``name`` (replacing a registration)."""
    spark = df.sparkSession
    ensure_database(spark, name)
    if table_exists(spark, name):
        kind = spark.catalog.getTable(quoted_table(name)).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table; refusing to replace it")
        spark.sql(f"DROP TABLE {quoted_table(name)}")
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quoted_table(name))


def _location_key(path: str) -> tuple[str, str, str]:
    parts = urlsplit(path)
    return parts.scheme or "file", parts.netloc, posixpath.normpath(parts.path or "/")


def same_location(a: str, b: str) -> bool:
    """Whether two paths name the same place (``/x`` equals ``file:///x``)."""
    return bool(a) and bool(b) and _location_key(a) == _location_key(b)


def location_contains(outer: str, inner: str) -> bool:
    """Whether ``inner`` is ``outer`` or lies inside it."""
    (so, no, po), (si, ni, pi) = _location_key(outer), _location_key(inner)
    return (so, no) == (si, ni) and (pi == po or pi.startswith(po.rstrip("/") + "/"))


def append_partitioned(df: DataFrame, name: str, partition_by: str = "month") -> None:
    """Append to a partitioned table, one file per partition value for a small batch."""
    (
        df.repartition(partition_by)
        .write.mode("append")
        .format("parquet")
        .partitionBy(partition_by)
        .saveAsTable(quoted_table(name))
    )


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when it does not exist."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_table(name)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _is_external(spark: SparkSession, name: str) -> bool:
    """Whether a table of that name exists; one whose files the catalog owns is an error."""
    if not table_exists(spark, name):
        return False
    kind = spark.catalog.getTable(quoted_table(name)).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{name} is a {kind} table; refusing to replace it")
    return True


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {quoted_table(name)}").collect()}


def _point_at(spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Let the catalog name ``name`` stand for the files at ``location``, which are complete.

    A plain table of the same columns changes by one catalog entry.  Otherwise a table that is
    ready takes the name over from the old one, which gets its name back if that fails.
    """
    old = table_location(spark, name) if _is_external(spark, name) else None
    if old and not partition_by and _ddl_columns(spark.table(quoted_table(name)).schema) == _ddl_columns(schema):
        spark.sql(f"ALTER TABLE {quoted_table(name)} SET TBLPROPERTIES ('{PREVIOUS}' = {_quoted_text(old)})")
        spark.sql(f"ALTER TABLE {quoted_table(name)} SET LOCATION {_quoted_text(location)}")
        spark.catalog.refreshTable(quoted_table(name))
        return
    ready, retired = f"{name}_{uuid.uuid4().hex}", f"{name}_{uuid.uuid4().hex}"
    ensure_table(spark, ready, schema, partition_by, location)
    if old:
        spark.sql(f"ALTER TABLE {quoted_table(ready)} SET TBLPROPERTIES ('{PREVIOUS}' = {_quoted_text(old)})")
        spark.sql(f"ALTER TABLE {quoted_table(name)} RENAME TO {quoted_table(retired)}")
    try:
        spark.sql(f"ALTER TABLE {quoted_table(ready)} RENAME TO {quoted_table(name)}")
    except Exception:
        if old:
            spark.sql(f"ALTER TABLE {quoted_table(retired)} RENAME TO {quoted_table(name)}")
        raise
    if old:
        drop_registration(spark, retired)


def replace_external_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Replace an external Parquet table by a new version in a folder of its own under ``path``.

    The old version can be read until the new one is complete, and stays if the write fails.
    A managed table of that name is an error, as dropping it would delete its files.
    """
    spark, partition_by = df.sparkSession, partition_by or []
    ensure_database(spark, name)
    _is_external(spark, name)
    version = f"{path.rstrip('/')}/{VERSION}{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(version)
    fields = sorted(df.schema.fields, key=lambda field: partition_by.index(field.name) + 1 if field.name in partition_by else 0)
    # files may hold nulls in any column, whatever the frame promised
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in fields])
    _point_at(spark, name, version, schema, partition_by)


def restore_previous(spark: SparkSession, name: str) -> DataFrame:
    """Undo the last replacement of a table, and return its rows; a second call undoes the first."""
    previous = _properties(spark, name).get(PREVIOUS)
    if previous is None:
        raise ValueError(f"{name} has no earlier version")
    partition_by = [column.name for column in spark.catalog.listColumns(quoted_table(name)) if column.isPartition]
    _point_at(spark, name, previous, spark.read.parquet(previous).schema, partition_by)
    return table_scan(spark, name)


def base_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the versions of a table: where it is now, or its place in its database."""
    location = table_location(spark, name)
    if location is None:
        schema, table = split_table_name(name)
        return f"{spark.catalog.getDatabase(quote_identifier(schema or spark.catalog.currentDatabase())).locationUri.rstrip('/')}/{table}"
    folder, _, last = location.rstrip("/").rpartition("/")
    return folder if last.startswith(VERSION) else location


def drop_registration(spark: SparkSession, name: str) -> None:
    """Forget an external table, which removes no files; refuse any other kind."""
    if table_exists(spark, name):
        kind = spark.catalog.getTable(quoted_table(name)).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table; refusing to drop it")
        spark.sql(f"DROP TABLE {quoted_table(name)}")


def refuse_source(source: DataFrame, path: str, name: str | None = None) -> None:
    """Fail if writing to ``path`` would touch files that ``source`` reads.

    If ``source`` is the catalog table ``name``, its location tells; otherwise Spark lists the files.
    """
    location = table_location(source.sparkSession, name) if name else None
    for place in [location] if location else source.inputFiles():
        if location_contains(path, place) or location_contains(place, path):
            raise ValueError(f"{path!r} would overwrite the source {place!r}")


def refresh_stats(spark: SparkSession, name: str) -> None:
    """Recompute a table's row count and size for the optimizer."""
    spark.sql(f"ANALYZE TABLE {quoted_table(name)} COMPUTE STATISTICS")


def shared_scratch_dir(spark: SparkSession, prefix: str = "tablewatch") -> str:
    """A new, unique folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory), which on a cluster is a shared file system that
    survives the loss of any executor.  It is never a machine-local temp dir.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
