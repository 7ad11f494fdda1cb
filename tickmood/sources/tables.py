"""Batch and streaming readers for the input tables in a data directory.

A data directory stores each table as a file or directory named ``<name>.parquet``. It can also be a
warehouse, so the output of ingestion or compaction can be used as input to any other job.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmood.functions.clock import to_utc_date
from tickmood.operators.unions import union_by_name
from tickmood.schemas import TABLE_SCHEMAS
from tickmood.sources.files import FileSystemClient
from tickmood.sources.warehouse import Warehouse, source_release_number


def table_location(data_dir: str, name: str) -> str:
    """Return a table's path in a plain (non-warehouse) data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.current().has(name) or warehouse.files.exists(
        table_location(data_dir, name)
    )


def table_folders(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the fully qualified paths that contain a table's data files."""
    warehouse = Warehouse(spark, data_dir)
    release = warehouse.current()
    folders = (
        release.folders(name) if release.has(name) else [table_location(data_dir, name)]
    )
    return [warehouse.files.qualified(folder) for folder in folders]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Files are listed eagerly, so every action sees the same snapshot even as new files arrive.
    """
    schema = table_schema(name)
    release = Warehouse(spark, data_dir).current()
    if release.has(name):
        return release.read(name).to(schema)
    return (
        spark.read.schema(schema)
        .parquet(table_location(data_dir, name))
        .select(schema.names)
    )


def read_recent_partitions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    time_col: str,
    is_sufficient: Callable[[DataFrame], bool],
) -> DataFrame | None:
    """Read all rows since a recent cutoff from a warehouse table partitioned by ``time_col``.

    Read the latest date or period partition, then the latest 4, 16 and so on, until the rows
    satisfy ``is_sufficient``. Return None if a full table scan is required.
    """
    release = Warehouse(spark, data_dir).current()
    partitions = release.partitions(name) if release.has(name) else []
    date_partitions = [label for label in partitions if label[0].isdigit()]
    num_recent = 1
    while num_recent < len(date_partitions):
        pruned = release.read(
            name, sorted(set(partitions) - set(date_partitions[:-num_recent]))
        )
        recent = pruned.where(
            to_utc_date(time_col) >= date_partitions[-num_recent].partition("T")[0]
        )
        if is_sufficient(recent):
            return recent
        num_recent *= 4
    return None


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an append-only table: existing files first, then new files as they arrive.

    ``batch_bytes`` splits a backlog into micro-batches of about that size, oldest files first. For
    a warehouse table, the stream covers both its current directories and any written later.
    """
    reader = spark.readStream.schema(table_schema(name)).option(
        "recursiveFileLookup", True
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)

    def stream_path(path: str) -> DataFrame:
        # The streaming file source accepts directories and globs, but not a plain file path.
        parent_dir, _, basename = path.rpartition("/")
        is_file = FileSystemClient(spark, path).is_file(path)
        return reader.parquet(f"{parent_dir}/{{{basename}}}" if is_file else path)

    warehouse = Warehouse(spark, data_dir)
    release = warehouse.current()
    if not release.has(name):
        return stream_path(table_location(data_dir, name))
    written_rows = reader.parquet(warehouse.written_files(name))
    current_rows = written_rows.where(
        source_release_number() >= release.replaced_in(name)
    )
    return union_by_name(current_rows, *map(stream_path, release.adopted_folders(name)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core ahead of expensive per-row processing.

    Only inputs of a few megabytes per core are read into fewer, so large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
