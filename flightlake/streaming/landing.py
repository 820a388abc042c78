"""Landed documents taken into several tables at once, by a stream that may stop at any moment.

A store holds one folder for each micro-batch in every table: ``decoded`` (bronze history and quarantine) and, if
wanted, ``live`` (the latest position of every aircraft). A batch counts once its folder in ``complete`` is written, after all
others. A batch that was broken off is run again with the same documents and writes over its own
folders, so that all tables always reflect the same documents, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from flightlake.operators.silver import dedup_latest
from flightlake.schemas import BRONZE, BRONZE_COLUMNS, DECODED
from flightlake.sources.payloads import bronze_rows, decode_documents, quarantined, write_decoded
from flightlake.streaming.jobs import run_to_end
from flightlake.workspace import complete_batches

LIVE_COLUMNS = BRONZE_COLUMNS[: BRONZE_COLUMNS.index("vertical_rate") + 1]
COMPLETE = "complete"
LIVE = StructType([BRONZE[name] for name in LIVE_COLUMNS])


def latest_positions(vectors: DataFrame) -> DataFrame:
    """For each aircraft the vector with the latest position; on a tie the latest contact, then the first by its columns.

    Vectors without an address, a position time or a coordinate have no part. A shared address is one aircraft.
    """
    known = vectors.select(*LIVE_COLUMNS).dropna(subset=["icao24", "time_position", "longitude", "latitude"])
    newest = [F.desc("time_position"), F.desc_nulls_last("last_contact")]
    return dedup_latest(known, ("icao24",), [*newest, *(F.asc_nulls_last(c) for c in LIVE_COLUMNS)])


def landing_stream(
    spark: SparkSession, payloads: DataFrame, store: str, checkpoint_dir: str, *, live: bool = False
) -> None:
    """Take landed documents into ``store`` until none is left; with ``live``, keep the latest positions too.

    Each document is parsed once. The live table has one row per aircraft, so that rewriting it with each batch costs little;
    every batch leaves a version, and all but the last can be removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"batch={batch_id}"
        write_decoded(decode_documents(batch), f"{store}/decoded/{part}", "overwrite")
        if live:
            seen = bronze_rows(session.read.schema(DECODED).parquet(f"{store}/decoded/{part}")).select(*LIVE_COLUMNS)
            if batch_id:
                seen = seen.union(session.read.schema(LIVE).parquet(f"{store}/live/batch={batch_id - 1}"))
            latest_positions(seen).write.mode("overwrite").parquet(f"{store}/live/{part}")
        session.range(1).write.mode("overwrite").parquet(f"{store}/{COMPLETE}/{part}")

    run_to_end(
        payloads.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _decoded(spark: SparkSession, store: str) -> DataFrame:
    done = complete_batches(spark, f"{store}/{COMPLETE}")
    if not done:
        return spark.createDataFrame([], DECODED)
    schema = StructType([*DECODED.fields]).add("batch", IntegerType())
    return spark.read.schema(schema).parquet(f"{store}/decoded").where(F.col("batch") < done)


def landed_bronze(spark: SparkSession, store: str) -> DataFrame:
    """The bronze history: every decoded vector of the complete batches."""
    return bronze_rows(_decoded(spark, store))


def landed_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The documents of the complete batches that can't be decoded."""
    return quarantined(_decoded(spark, store))


def live_positions(spark: SparkSession, store: str) -> DataFrame:
    """The latest known position of every aircraft, after the same documents as the bronze history."""
    done = complete_batches(spark, f"{store}/{COMPLETE}")
    if not done:
        return spark.createDataFrame([], LIVE)
    return spark.read.schema(LIVE).parquet(f"{store}/live/batch={done - 1}")
