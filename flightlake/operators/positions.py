"""Where aircraft were at given clock times, between their reports too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import with_previous


def located_points(positions: DataFrame, *more: Column | str) -> DataFrame:
    """One point per aircraft and position time: ``icao24``, ``time`` and the lowest ``at`` (longitude, latitude, ``more``).

    Points without an address, a time or a coordinate that is a number are left out.
    """
    there = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("longitude", "latitude")]
    known = positions.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull() & there[0] & there[1])
    at = F.min(F.struct("longitude", "latitude", *more)).alias("at")
    return known.groupBy("icao24", F.col("time_position").alias("time")).agg(at)


def clock_positions(positions: DataFrame, every_s: int = 60, gap_s: int = 60, bucket_s: int = 86_400) -> DataFrame:
    """The position of every aircraft at each multiple of ``every_s``, interpolated between reports.

    A clock time counts if it is a report's own or lies between two reports at most ``gap_s`` apart. An altitude
    is null if one that it needs is missing. Long tracks are read in buckets of ``bucket_s``.
    """
    points = located_points(positions, F.coalesce("baro_altitude", F.lit(float("nan"))).alias("altitude"))
    steps = with_previous(points, "icao24", ["time"], F.floor(F.col("time") / bucket_s), ("time", "at"))
    time, before = F.col("time"), F.col("prev_time")
    near = F.when(time - before <= gap_s, before)
    first = F.coalesce(F.floor(near / every_s) + 1, F.ceil(time / every_s)) * every_s
    last = F.floor(time / every_s) * every_s
    clocks = F.when(first <= last, F.sequence(first, last, F.lit(every_s).cast("bigint")))
    frames = steps.select("icao24", "time", "at", "prev_time", "prev_at", F.explode(clocks).alias("clock_time"))

    def at_clock(field: str) -> Column:
        now, then = F.col("at")[field], F.col("prev_at")[field]
        moved = then + (now - then) * ((F.col("clock_time") - before) / (time - before))
        return F.when(F.col("clock_time") == time, now).otherwise(moved)

    return frames.select(
        "icao24",
        "clock_time",
        at_clock("longitude").alias("longitude"),
        at_clock("latitude").alias("latitude"),
        F.nullif(at_clock("altitude"), F.lit(float("nan"))).alias("altitude_m"),
    )


# Reference SQL: positions at full minutes, between reports at most 60 s apart.
CLOCK_POSITIONS_SQL = """
WITH r AS (
  SELECT icao24, time_position AS t, longitude AS lon, latitude AS lat,
         CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END AS alt
  FROM dense_states
  WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
), p AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY icao24, t ORDER BY lon, lat, alt NULLS LAST) = 1
), s AS (
  SELECT *, lead(t) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2, lead(alt) OVER w AS alt2
  FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY t)
), m AS (SELECT *, (t // 60 + 1) * 60 AS c FROM s WHERE t2 - t <= 60)
SELECT icao24, t AS clock_time, lon AS longitude, lat AS latitude, alt AS altitude_m FROM p WHERE t % 60 = 0
UNION ALL
SELECT icao24, c, lon + (lon2 - lon) * (c - t) / (t2 - t), lat + (lat2 - lat) * (c - t) / (t2 - t),
       alt + (alt2 - alt) * (c - t) / (t2 - t)
FROM m WHERE c < t2
"""
