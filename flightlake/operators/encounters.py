"""Encounters of aircraft that came closer than the usual separation, from dense position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.columns import EARTH_RADIUS_KM, haversine_km
from flightlake.operators.sequence import running_count, with_previous
from flightlake.operators.silver import filter_airborne
from flightlake.workspace import checkpoint_root


def _cells(values: dict[str, tuple[Column, float, float]], reach: bool) -> dict[str, Column]:
    """The cell of each value, or with ``reach`` all cells within its reach; ``values`` holds (value, reach, cell width)."""
    if not reach:
        return {name: F.floor(value / width) for name, (value, _, width) in values.items()}
    return {
        name: F.sequence(F.floor((value - far) / width), F.floor((value + far) / width))
        for name, (value, far, width) in values.items()
    }


def separation_losses(
    positions: DataFrame, within_km: float = 9.26, within_m: float = 300.0, within_s: int = 5, gap_s: int = 60
) -> DataFrame:
    """Encounters of two airborne aircraft closer than ``within_km`` and ``within_m`` at most ``within_s`` apart in time.

    Close positions meet in cells of time, altitude and space. Space is cut along the axes through the earth's centre, so
    cells work alike at the poles and the date line. One aircraft of a pair stands in its own cell, the other in all
    cells within reach, so each pair meets once. An encounter ends when the next conflict comes over ``gap_s`` later.
    """
    flying = (
        filter_airborne(positions, null_is_ground=False)
        .select("icao24", "time_position", "latitude", "longitude", "baro_altitude")
        .dropna()
        .distinct()
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    values = {
        "t": (F.col("time_position"), within_s, 6 * within_s),
        "h": (F.col("baro_altitude"), within_m, 4 * within_m),
        "x": (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), within_km, 4 * within_km),
        "y": (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), within_km, 4 * within_km),
        "z": (EARTH_RADIUS_KM * F.sin(lat), within_km, 4 * within_km),
    }
    at_home = flying.withColumns(_cells(values, reach=False))
    around = flying.withColumns(_cells(values, reach=True))
    for name in values:
        around = around.withColumn(name, F.explode(name))
    a, b = at_home.alias("a"), around.alias("b")
    near = (
        (F.col("a.icao24") < F.col("b.icao24"))
        & (F.abs(F.col("a.time_position") - F.col("b.time_position")) <= within_s)
        & (F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")) < within_m)
    )
    for name in values:
        near &= F.col(f"a.{name}") == F.col(f"b.{name}")
    distance = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    checkpoint_root(positions.sparkSession)
    conflicts = (
        a.join(b, near)
        .select(
            F.struct(F.col("a.icao24").alias("a"), F.col("b.icao24").alias("b")).alias("pair"),
            F.greatest("a.time_position", "b.time_position").alias("time"),
            distance.alias("km"),
        )
        .where(F.col("km") < within_km)
        .groupBy("pair", "time")
        .agg(F.min("km").alias("km"))
        .checkpoint()
    )
    ordered = with_previous(conflicts, "pair", ["time"], F.floor(F.col("time") / 86_400), ("time",))
    begins = F.col("prev_time").isNull() | (F.col("time") - F.col("prev_time") > gap_s)
    encounters = running_count(ordered, "pair", ["time"], begins, "encounter").groupBy("pair", "encounter")
    return encounters.agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.min("km").alias("min_distance_km")
    ).select(
        F.col("pair.a").alias("icao24_a"), F.col("pair.b").alias("icao24_b"), "start_time", "end_time", "min_distance_km"
    )


# Reference SQL: encounters within 9.26 km, 300 m and 5 s.
SEPARATION_LOSSES_SQL = """
WITH p AS (
  SELECT DISTINCT icao24, time_position AS t, latitude AS lat, longitude AS lon, baro_altitude AS alt FROM dense_states
  WHERE on_ground IS NOT TRUE AND icao24 IS NOT NULL AND time_position IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(baro_altitude)
), c AS (
  SELECT a.icao24 AS a, b.icao24 AS b, greatest(a.t, b.t) AS t,
         2 * 6371.0088 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
  FROM p a JOIN p b ON a.icao24 < b.icao24 AND b.t BETWEEN a.t - 5 AND a.t + 5 AND abs(a.alt - b.alt) < 300
), g AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY a, b ORDER BY t) > 60, true) AS begins FROM c WHERE km < 9.26
), n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY a, b ORDER BY t) AS encounter FROM g)
SELECT a AS icao24_a, b AS icao24_b, min(t) AS start_time, max(t) AS end_time, min(km) AS min_distance_km
FROM n GROUP BY a, b, encounter
"""
