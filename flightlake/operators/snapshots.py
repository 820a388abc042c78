"""Per-snapshot profiles of landed documents.

Most of these work inside one document with higher-order array functions
(``filter``, ``transform``, ``slice``) on the parsed state list, so they need
no shuffle at all: a document is read, profiled and emitted by one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.columns import epoch_to_iso, short_label, strip_callsign, whole_number
from flightlake.schemas import WIRE_FIELDS
from flightlake.sources.payloads import (
    _doc,
    ingestion_time,
    is_object,
    payload_issue,
    snapshot_time,
    states_of,
    value_at,
    with_doc,
)


def parsed_snapshots(payloads: DataFrame) -> DataFrame:
    """Parseable bodies (JSON objects) with their vectors; none when ``states`` is
    missing, null, empty or not a list of lists."""
    docs = with_doc(payloads).where(is_object(_doc()))
    empty = F.array().cast("array<variant>")
    vectors = F.when(payload_issue(_doc()) == F.lit("bad_states"), empty).otherwise(
        F.coalesce(states_of(_doc()), empty)
    )
    return docs.select(
        "payload_id",
        "landed_ts",
        snapshot_time(_doc()).alias("time_d"),
        vectors.alias("states"),
    )


def _has_latitude(vec: Column) -> Column:
    return value_at(vec, "latitude", "double").isNotNull()


def _flag(vec: Column) -> Column:
    return value_at(vec, "on_ground", "boolean")


def snapshot_profile(payloads: DataFrame) -> DataFrame:
    """Vectors in the snapshot, with a latitude, and airborne (a missing flag counts as airborne)."""
    snaps = parsed_snapshots(payloads)
    st = F.col("states")
    return snaps.select(
        "payload_id",
        whole_number("time_d").alias("api_time"),
        epoch_to_iso(whole_number("time_d")).alias("api_time_iso"),
        F.size(st).cast("bigint").alias("in_box"),
        F.size(F.filter(st, _has_latitude)).cast("bigint").alias("with_position"),
        F.size(F.filter(st, lambda x: _has_latitude(x) & ~F.coalesce(_flag(x), F.lit(False))))
        .cast("bigint")
        .alias("airborne"),
    )


def snapshot_top_countries(payloads: DataFrame, n: int = 5) -> DataFrame:
    """Per snapshot, the ``n`` most frequent countries among vectors with a latitude.

    Ties go to the country seen first in the document. Counting happens per
    (snapshot, country), so the ranking window only sees one row per country.
    """
    snaps = parsed_snapshots(payloads)
    vecs = snaps.select("payload_id", F.posexplode("states").alias("pos", "vec")).where(_has_latitude(F.col("vec")))
    counts = vecs.groupBy("payload_id", value_at(F.col("vec"), "origin_country", "string").alias("origin_country")).agg(
        F.count(F.lit(1)).alias("vectors"), F.min("pos").alias("_first")
    )
    w = Window.partitionBy("payload_id").orderBy(F.desc("vectors"), F.asc("_first"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("payload_id", "rank", "origin_country", "vectors")
    )


@F.pandas_udf(T.DoubleType())
def round_half_even(values: pd.Series, digits: pd.Series) -> pd.Series:
    """Round each double's exact binary value, ties to even, as Python's round does."""
    return pd.Series(
        [None if pd.isna(v) else float(round(v, int(d))) for v, d in zip(values, digits)], dtype="float64"
    )


def snapshot_airborne_sample(payloads: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` airborne vectors of each snapshot in document order, as display labels.

    The vectors are picked inside the document with ``filter`` and ``slice``, so
    at most ``n`` rows per snapshot are produced and only those reach the
    display rounding.
    """
    snaps = parsed_snapshots(payloads)
    indexed = F.transform("states", lambda x, i: F.struct(i.alias("position"), x.alias("vec")))
    airborne = F.filter(indexed, lambda s: _has_latitude(s["vec"]) & ~F.coalesce(_flag(s["vec"]), F.lit(False)))
    picked = snaps.select("payload_id", F.inline(F.slice(airborne, 1, n)))
    v = F.col("vec")
    return picked.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        value_at(v, "icao24", "string").alias("icao24"),
        short_label(strip_callsign(value_at(v, "callsign", "string")), "", 8).alias("callsign_label"),
        short_label(value_at(v, "origin_country", "string"), "None", 13).alias("country_label"),
        round_half_even(value_at(v, "baro_altitude", "double"), F.lit(0)).alias("alt_m"),
        round_half_even(value_at(v, "velocity", "double") * F.lit(3.6), F.lit(1)).alias("speed_kmh"),
    )


def snapshot_first_record(payloads: DataFrame) -> DataFrame:
    """The first vector of each non-empty snapshot as a JSON event, all 17 keys in wire order."""
    snaps = parsed_snapshots(payloads).where(F.size("states") > 0)
    first = F.col("states")[0]
    fields = []
    for name in WIRE_FIELDS:
        if name == "callsign":
            value = strip_callsign(value_at(first, name, "string"))
        else:
            value = value_at(first, name, "variant")
        fields.append(value.alias(name))
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return snaps.select("payload_id", record.alias("record"))


def snapshot_collection_summary(payloads: DataFrame) -> DataFrame:
    """Vectors and airborne vectors (a missing flag counts as grounded) per non-empty snapshot."""
    snaps = parsed_snapshots(payloads).where(F.size("states") > 0)
    return snaps.select(
        "payload_id",
        ingestion_time(F.col("time_d"), F.col("landed_ts")).alias("ingestion_ts"),
        F.size("states").cast("bigint").alias("vectors"),
        F.size(F.filter("states", lambda x: _flag(x) == F.lit(False))).cast("bigint").alias("airborne"),
    )
