"""Structured Streaming jobs over landed payloads and bronze.

Each job reads its source as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes to a sink that makes a
restart neither repeat nor lose rows: the Parquet file sink commits files
through its own log, and ``foreachBatch`` sinks overwrite a folder named by the
batch id, so a replayed batch replaces its own output.

``trigger(availableNow=True)`` processes what has landed and stops, which is
how an hourly scheduler runs them; with another trigger they run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.columns import classify_region, infer_on_ground
from flightlake.operators.snapshots import snapshot_collection_summary
from flightlake.schemas import BRONZE, BRONZE_COLUMNS, PAYLOADS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """Stream table ``<folder>/<table>.parquet``: a folder of part files, or a single file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk, checkpointed).

    For state that grows with the number of keys, such as first-copy dedup or
    sessions. It is a session setting read when a query starts; a checkpoint
    must keep the provider it was created with.
    """
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def collection_summary_stream(spark: SparkSession, payloads: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Vectors and airborne vectors per landed snapshot, appended as snapshots arrive."""
    q = (
        snapshot_collection_summary(payloads)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    run_to_end(q)


def _replace_result(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return write


def positioned_traffic_counts(bronze: DataFrame) -> DataFrame:
    positioned = bronze.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    airborne = ~infer_on_ground("on_ground", "velocity", "baro_altitude")
    return positioned.groupBy(
        "ingest_date", "hour", classify_region("latitude", "longitude").alias("region")
    ).agg(F.count(F.lit(1)).alias("observations"), F.count_if(airborne).alias("airborne"))


def hourly_traffic_stream(spark: SparkSession, bronze: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Running positioned and airborne counts per collection hour and region.

    No watermark: late rows still update their hour. The state holds one row
    per (date, hour, region), bounded by the time span, so complete output is
    small and each batch replaces the whole result.
    """
    q = (
        positioned_traffic_counts(bronze)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_result(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def first_copies(bronze: DataFrame) -> DataFrame:
    """The earliest collection of each (icao24, time_position)."""
    known = bronze.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
    return known.groupBy("icao24", "time_position").agg(F.min("ingestion_ts").alias("first_ingestion_ts"))


def dedup_positions_stream(spark: SparkSession, bronze: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Earliest collection of each (icao24, time_position), whatever the arrival order.

    A batch emits a key only if it is new or has an earlier copy than all before. What was emitted
    is itself the state: each batch is compared with the folders of the batches before it, so a
    replayed batch gives the same rows again, and nothing is held in executor memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = first_copies(batch)
        if batch_id:
            earlier = emitted_copies(session, out_dir).where(F.col("batch") < batch_id)
            known = earlier.groupBy("icao24", "time_position").agg(F.min("first_ingestion_ts").alias("known"))
            fresh = fresh.join(known, ["icao24", "time_position"], "left")
            fresh = fresh.where(F.col("known").isNull() | (F.col("first_ingestion_ts") < F.col("known"))).drop("known")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    q = (
        bronze.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def emitted_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything emitted so far, with the number of its batch."""
    schema = "icao24 string, time_position bigint, first_ingestion_ts timestamp, batch bigint"
    return spark.read.schema(schema).parquet(out_dir)


def read_first_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated positions: for each key, its last and thus earliest emitted copy."""
    emitted = emitted_copies(spark, out_dir)
    return emitted.groupBy("icao24", "time_position").agg(F.min("first_ingestion_ts").alias("first_ingestion_ts"))


def flight_sessions(bronze: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions per aircraft; an event ``gap_s`` seconds or more after the previous one starts a new one.

    Session windows that touch are merged, and events have whole seconds, so the windows are a second shorter.
    """
    events = bronze.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("time_position")
    )
    return (
        events.groupBy("icao24", F.session_window("event_time", f"{gap_s - 1} seconds").alias("session"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event"))
        .select(
            "icao24",
            F.col("session.start").alias("session_start"),
            "last_event",
            "events",
        )
    )


def flight_sessions_stream(
    spark: SparkSession, bronze: DataFrame, out_dir: str, checkpoint_dir: str, rocksdb: bool = False
) -> None:
    """Sessions per aircraft split by silences of ``gap`` or more; late events merge sessions.

    Without a watermark no event is dropped for lateness, so complete output is
    used and every batch replaces the whole session table. ``rocksdb`` keeps
    the session state in the RocksDB state store.
    """
    if rocksdb:
        use_rocksdb_state(spark)
    q = (
        flight_sessions(bronze)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_result(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def payload_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, folder, "payloads", PAYLOADS)


def bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, folder, "bronze_states", BRONZE).select(*BRONZE_COLUMNS)
