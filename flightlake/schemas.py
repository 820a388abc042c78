"""Layer schemas, wire order and the default geographic boxes.

Every layer has a declared ``StructType`` so that files written at different
times, or by different collectors, are read with the same types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Positions of the 17 values of a state vector, in the order the position API sends them.
WIRE_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "true_track",
    "vertical_rate",
    "sensors",
    "geo_altitude",
    "squawk",
    "spi",
    "position_source",
)

BRONZE = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("time_position", T.LongType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("true_track", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("geo_altitude", T.DoubleType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("spi", T.BooleanType()),
        T.StructField("position_source", T.IntegerType()),
        T.StructField("api_time", T.LongType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE.fields)

# Decoded documents as they are stored: bronze rows, and with ``outcome`` "quarantine" the documents that can't be decoded.
DECODED = T.StructType(
    [
        *BRONZE.fields,
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("time_position", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("heading_deg", T.DoubleType()),
        T.StructField("vertical_rate_ms", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("region", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude rectangle with a label."""

    label: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Collection area requested from the position API: lat -34 to 6, lon -74 to -34.
COLLECTION_BOX = Box("collection", -34.0, 6.0, -74.0, -34.0)

# Macro-region boxes in priority order; the first box containing a point wins.
REGION_BOXES = (
    Box("Norte", -5.5, 6.0, -74.0, -46.0),
    Box("Nordeste", -18.0, -1.0, -48.0, -34.0),
    Box("Centro-Oeste", -25.0, -14.0, -61.0, -50.0),
    Box("Sudeste", -25.5, -14.0, -50.0, -39.0),
    Box("Sul", -34.0, -22.0, -58.0, -48.0),
)
# Label for points outside every box, or without a usable coordinate.
FALLBACK_REGION = "Fora/Indefinido"
REGION_LABELS = tuple(b.label for b in REGION_BOXES) + (FALLBACK_REGION,)
