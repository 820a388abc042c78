"""Reading and writing the layer tables.

A *root* is a folder holding one Parquet table per layer, named
``<table>.parquet``: a single file or a directory of part files (Spark reads
both the same way). Readers declare the expected schema where there is one,
so that Parquet files of other producers do not change the types we compute with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import BRONZE, PAYLOADS, SILVER


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread_small(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has cores.

    For CPU-heavy or multi-pass work (decoding documents, fitting models) on a
    table stored as a few large row groups. Inputs with at least one split per
    core, which is any table of real size, are returned as they are, with no
    shuffle. Streaming inputs are returned as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_states", BRONZE)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_states", SILVER)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads", PAYLOADS)


def read_legacy_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Older collector's rows with their inferred types, read as they are."""
    return read_table(spark, root, "bronze_legacy")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path``.

    Rows are clustered on the partition columns first so that each partition
    directory gets few, large files instead of one file per task.
    """
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
