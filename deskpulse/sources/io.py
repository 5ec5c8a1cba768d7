"""Reading, writing and publishing tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` file or
folder per table.  Writes replace a table whole, as the nightly build
rebuilds every object from the raw exports.  Published objects are named
``<layer>.<name>`` in the session catalog: raw exports as external tables
under their declared schemas, staging as views, marts as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskpulse.sources.schemas import RAW_SCHEMAS, TICKET_ML_SCORES, TICKET_VERSIONS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    """Declared schema of a raw table, of the ticket change log or of the scores table."""
    return {**RAW_SCHEMAS, "ticket_versions": TICKET_VERSIONS, "ticket_ml_scores": TICKET_ML_SCORES}[name]


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table (or the scores table) under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five raw tables of a help-desk export folder, by name."""
    return {name: read_source(spark, root, name) for name in RAW_SCHEMAS}


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None, partition_by=None) -> None:
    """Replace the table at ``path`` with ``df``.

    With ``schema`` the frame is first conformed to it (column order, types
    and nullability), so a writer cannot silently change a table's layout.
    """
    if schema is not None:
        df = df.to(schema)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _replace_object(spark: SparkSession, layer: str, name: str) -> None:
    """Drop ``<layer>.<name>`` whatever kind of object it is, creating the layer if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{layer}`.`{name}`")


def register_raw(spark: SparkSession, root: str, layer: str = "raw") -> None:
    """Register the five raw exports as external tables under declared schemas."""
    for name, schema in RAW_SCHEMAS.items():
        _replace_object(spark, layer, name)
        spark.sql(
            f"CREATE TABLE `{layer}`.`{name}` ({_ddl(schema)}) USING parquet "
            f"LOCATION '{table_path(root, name)}'"
        )


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> None:
    """Create or replace the view ``<layer>.<name>`` defined by ``select_sql``."""
    _replace_object(spark, layer, name)
    spark.sql(f"CREATE VIEW `{layer}`.`{name}` AS {select_sql}")


def publish_table(spark: SparkSession, df: DataFrame, layer: str, name: str, path: str,
                  schema: T.StructType | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing it, and register ``<layer>.<name>`` over it.

    With ``partition_by`` the files are laid out by those columns, so reads
    filtered on them skip whole folders.  Returns the published table as
    read back, in the frame's column order, so later steps reuse the stored
    result instead of recomputing its plan.
    """
    columns = df.columns
    write_table(df, path, schema, partition_by)
    _replace_object(spark, layer, name)
    if partition_by:
        # Declare the schema so partition columns keep their types (inference would narrow them).
        stored = T.StructType([f for f in df.schema.fields if f.name not in partition_by]
                              + [df.schema[c] for c in partition_by])
        cols = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE `{layer}`.`{name}` ({_ddl(stored)}) USING parquet PARTITIONED BY ({cols}) "
                  f"LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE `{layer}`.`{name}`")
    else:
        spark.sql(f"CREATE TABLE `{layer}`.`{name}` USING parquet LOCATION '{path}'")
    return spark.table(f"`{layer}`.`{name}`").select(*columns)
