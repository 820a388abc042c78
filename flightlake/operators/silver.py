"""Bronze to silver: keep positioned rows, normalize units and labels, keep the
latest collected copy of each (icao24, time_position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.columns import (
    blank_to_null,
    classify_region,
    infer_on_ground,
    speed_kmh,
)
from flightlake.schemas import REGION_BOXES, SILVER_COLUMNS

DEDUP_KEYS = ("icao24", "time_position")


def filter_positioned(bronze: DataFrame) -> DataFrame:
    """Rows with both coordinates; no range check (NaN passes and is labelled later)."""
    return bronze.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def normalize_states(bronze: DataFrame, boxes=REGION_BOXES, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15 silver columns from bronze columns, plus any ``keep`` columns."""
    return bronze.select(
        "icao24",
        blank_to_null("callsign").alias("callsign"),
        "origin_country",
        "time_position",
        "longitude",
        "latitude",
        F.col("baro_altitude").alias("altitude_m"),
        speed_kmh("velocity").alias("speed_kmh"),
        F.col("true_track").alias("heading_deg"),
        F.col("vertical_rate").alias("vertical_rate_ms"),
        infer_on_ground("on_ground", "velocity", "baro_altitude").alias("on_ground"),
        "ingestion_ts",
        "ingest_date",
        "hour",
        classify_region("latitude", "longitude", boxes).alias("region"),
        *keep,
    )


def latest_copy_order(prefer: tuple = ()) -> list:
    """Newest collection first, then newest last contact, then a total order on the output."""
    return [
        *prefer,
        F.col("ingestion_ts").desc_nulls_last(),
        F.col("last_contact").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in SILVER_COLUMNS],
    ]


def dedup_latest(rows: DataFrame, keys=DEDUP_KEYS, order=None) -> DataFrame:
    """One row per key, the first under ``order`` (latest copy by default).

    ``row_number() == 1`` is planned as a window group limit: each map task keeps
    only its best row per key before the shuffle, so a key repeated in every
    collection (a shared placeholder address) sends at most one row per task.
    """
    order = order if order is not None else latest_copy_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def silver_from_bronze(bronze: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """The whole silver table as a DataFrame (position filter, normalize, dedup)."""
    normalized = normalize_states(filter_positioned(bronze), boxes, keep=("last_contact",))
    return dedup_latest(normalized).select(*SILVER_COLUMNS)


def filter_airborne(df: DataFrame, flag: str = "on_ground", null_is_ground: bool = True) -> DataFrame:
    """Airborne rows; ``null_is_ground`` says how a missing flag is read."""
    airborne = ~F.col(flag)
    return df.where(airborne if null_is_ground else airborne | F.col(flag).isNull())
