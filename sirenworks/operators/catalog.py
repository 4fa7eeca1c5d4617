"""Catalog lifecycle: databases, managed Parquet tables, shared views and caches.

Every operation is repeatable: creating what exists or dropping what is
missing is not an error. Data is only ever removed through the catalog, and
only in a database or table the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _path_holds_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def create_database(spark: SparkSession, db: str) -> None:
    """Create a database unless it exists.

    When the catalog does not know the database but its default folder
    already holds files (left by an application whose catalog is gone), the
    database gets a folder of its own for this application instead, so its
    tables never mix with, or delete, files this catalog does not know.
    """
    if spark.catalog.databaseExists(db):
        return
    default = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{db}.db"
    if _path_holds_files(spark, default):
        app = spark.sparkContext.applicationId.replace("/", "_").replace(":", "_")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)} LOCATION '{default}_{app}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)}")


def drop_schema(spark: SparkSession, db: str) -> None:
    """Drop an empty database; a missing one is a no-op, a non-empty one an error."""
    spark.sql(f"DROP SCHEMA IF EXISTS {_ident(db)}")


def reset_database(spark: SparkSession, db: str) -> None:
    """Drop a database with all its tables through the catalog, then create it empty.

    Creating it once more before the last drop makes the catalog own, and so discard, what an
    earlier application left in the database's folder.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {_ident(db)} CASCADE")
    spark.sql(f"CREATE DATABASE {_ident(db)}")
    spark.sql(f"DROP DATABASE {_ident(db)} CASCADE")
    spark.sql(f"CREATE DATABASE {_ident(db)}")


def open_database(spark: SparkSession, db: str) -> None:
    """Make a database ready for a job: create it unless the catalog knows it, keep it otherwise."""
    create_database(spark, db)


def create_parquet_table(spark: SparkSession, name: str, schema: T.StructType) -> bool:
    """Create an empty managed Parquet table unless it exists; True when it was created."""
    if spark.catalog.tableExists(name):
        return False
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({ddl}) USING parquet")
    return True


def global_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a frame to every session of the application and read it back by name."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows of a managed table and keep its schema."""
    spark.sql(f"TRUNCATE TABLE {_ident(name)}")


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a session or global temporary view and release its cache; False when it did not exist."""
    if name.startswith("global_temp."):
        return spark.catalog.dropGlobalTempView(name.split(".", 1)[1])
    return spark.catalog.dropTempView(name)


def cache_lazy_table(spark: SparkSession, name: str, source_table: str) -> DataFrame:
    """Name a table's rows as a view cached on first use.

    Later queries over ``source_table`` use the cache too, because Spark
    matches cached plans, not names.
    """
    drop_view(spark, name)
    spark.sql(f"CACHE LAZY TABLE {_ident(name)} AS SELECT * FROM {_ident(source_table)}")
    return spark.table(name)


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite with) a frame's rows into a table by position, casting to its types."""
    df.write.insertInto(table, overwrite=overwrite)


def table_names(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables stored in a database; temporary views, which every database lists, are left out."""
    return sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary)


def _rename_table(spark: SparkSession, name: str, to: str, partitioned: bool) -> None:
    """Rename a managed table and, since its folder moves along, look up its partitions anew.

    Partitions keep the folder they were first stored in. A dropped table deletes its partitions'
    folders, so a stale one would take the rows of the table that has since got that name.
    """
    spark.sql(f"ALTER TABLE {_ident(name)} RENAME TO {_ident(to)}")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {_ident(to)} SYNC PARTITIONS")


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(table)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a frame as a managed Parquet table, replacing any table of that name.

    The rows are written to a staging table first and swapped in through the
    catalog, so a frame that reads the old table can replace it. The old table keeps
    existing under another name until the new one has taken its place; a job that was
    stopped in between leaves one of the two, and the next call puts the old one back first.
    """
    spark = df.sparkSession
    staging, old = f"{name}__staging", f"{name}__old"
    if spark.catalog.tableExists(old) and not spark.catalog.tableExists(name):
        _rename_table(spark, old, name, _is_partitioned(spark, old))
    spark.sql(f"DROP TABLE IF EXISTS {_ident(staging)}")
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {_ident(old)}")
        _rename_table(spark, name, old, _is_partitioned(spark, name))
    _rename_table(spark, staging, name, bool(partition_by))
    spark.sql(f"DROP TABLE IF EXISTS {_ident(old)}")
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, partitions: DataFrame) -> None:
    """Overwrite the listed partitions of a table with a frame's rows; those left without rows are dropped.

    ``partitions`` holds one row per partition (few: they pass through the driver) in the table's
    partition columns, and ``df`` has rows of these partitions only. Other partitions are untouched.
    """
    spark = df.sparkSession
    columns = partitions.columns
    filled = {tuple(r) for r in df.select(columns).distinct().collect()}
    key, before = "spark.sql.sources.partitionOverwriteMode", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set(key, "dynamic")
    try:
        df.select(spark.table(name).columns).repartition(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    for row in partitions.distinct().collect():
        if tuple(row) not in filled:
            which = ", ".join(f"`{c}` = '{v}'" for c, v in row.asDict().items())
            spark.sql(f"ALTER TABLE {_ident(name)} DROP IF EXISTS PARTITION ({which})")
