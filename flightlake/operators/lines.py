"""Aircraft tracks as light lines for maps: points that a line passes closely anyway are left out.

A track is simplified by splitting it at its farthest point again and again. Parts of very long tracks are first split by
Spark, one round for all of them at once, until each part is small enough for one task to finish alone; a
part depends on nothing but its own end points, so the result is the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.positions import located_points
from flightlake.operators.sequence import running_count, with_previous
from flightlake.workspace import new_work_dir

METRES_PER_DEGREE = 111_195
PART = ("icao24", "track_start", "part")


def track_points(positions: DataFrame, gap_s: int = 1800, bucket_s: int = 86_400) -> DataFrame:
    """Points with the ``track_start`` of their track, and their place on a plane in metres (``x``, ``y``).

    A track goes on until a gap of over ``gap_s``. On the plane a degree of longitude has its length at the track's first point.
    """
    points = with_previous(located_points(positions), "icao24", ["time"], F.floor(F.col("time") / bucket_s), ("time",))
    begins = F.coalesce(F.col("time") - F.col("prev_time") > gap_s, F.lit(True))
    points = running_count(points, "icao24", ["time"], begins, "leg").select("icao24", "leg", "time", "at.longitude", "at.latitude")
    starts = points.groupBy("icao24", "leg").agg(
        F.min("time").alias("track_start"), F.cos(F.radians(F.min_by("latitude", "time"))).alias("scale")
    )
    x = F.col("longitude") * F.col("scale") * METRES_PER_DEGREE
    y = F.col("latitude") * METRES_PER_DEGREE
    return points.join(starts, ["icao24", "leg"]).select(
        "icao24", "track_start", "time", "longitude", "latitude", x.alias("x"), y.alias("y")
    )


def _kept(x: np.ndarray, y: np.ndarray, within_cm: int) -> np.ndarray:
    """Which points of a part in time order a line needs."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    waiting = [(0, len(x) - 1)]
    while waiting:
        a, b = waiting.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        along = np.clip((px * dx + py * dy) / ((dx * dx + dy * dy) or 1.0), 0, 1)
        away = np.round(100 * np.hypot(px - along * dx, py - along * dy))
        at = int(away.argmax())
        if away[at] > within_cm:
            keep[a + 1 + at] = True
            waiting += [(a, a + 1 + at), (a + 1 + at, b)]
    return keep


def _away(first: str = "first", last: str = "last") -> Column:
    """The distance of a point from the segment between two others, in whole centimetres."""
    dx, dy = F.col(last)["x"] - F.col(first)["x"], F.col(last)["y"] - F.col(first)["y"]
    px, py = F.col("x") - F.col(first)["x"], F.col("y") - F.col(first)["y"]
    share = F.coalesce(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    return F.round(100 * F.hypot(px - along * dx, py - along * dy)).cast("bigint")


def _split_long_parts(points: DataFrame, max_points: int, within_cm: int) -> DataFrame:
    """Points with their ``part``, of at most ``max_points`` points; a point where parts meet is in both."""
    spark, folder = points.sparkSession, new_work_dir(points.sparkSession, "lines")
    parts, number = points.withColumn("part", F.col("track_start")), 0
    while True:
        parts.write.parquet(f"{folder}/split/round={number}")
        parts = spark.read.parquet(f"{folder}/split/round={number}")
        point = F.struct("x", "y")
        ends = parts.groupBy(*PART).agg(
            F.count(F.lit(1)).alias("n"), F.min_by(point, "time").alias("first"), F.max_by(point, "time").alias("last")
        )
        long = parts.join(ends.where(F.col("n") > max_points), list(PART))
        parts.join(ends.where(F.col("n") <= max_points), list(PART), "left_semi").write.parquet(f"{folder}/short/round={number}")
        if long.isEmpty():
            return spark.read.parquet(f"{folder}/short").drop("round")
        farthest = long.groupBy(*PART).agg(
            F.max(F.struct(_away().alias("away"), (-F.col("time")).alias("before"))).alias("far"),
            F.min("time").alias("begin"),
            F.max("time").alias("end"),
        )
        split = F.when(F.col("far.away") > within_cm, -F.col("far.before"))
        met = parts.join(farthest.select(*PART, split.alias("split"), "begin", "end"), list(PART))
        # Without a far point only the ends are left, which form a part of two points.
        met = met.where(F.col("split").isNotNull() | F.col("time").isin(F.col("begin"), F.col("end")))
        sides = F.when(F.col("time") == F.col("split"), F.array("part", "split"))
        sides = sides.when(F.col("time") > F.col("split"), F.array("split")).otherwise(F.array("part"))
        parts = met.withColumn("part", F.explode(sides)).select(*points.columns, "part")
        number += 1


def track_lines(positions: DataFrame, within_m: float = 100.0, gap_s: int = 1800, max_points: int = 100_000) -> DataFrame:
    """The points that a line through each track needs to pass all others within ``within_m``.

    Between two neighbouring kept points the farthest one is kept if it is farther than that from the straight
    segment, the earliest of several, and so on until none is.
    """
    within_cm = round(100 * within_m)

    def simplify(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("time", ignore_index=True)
        return part[_kept(part["x"].to_numpy(), part["y"].to_numpy(), within_cm)]

    parts = _split_long_parts(track_points(positions, gap_s), max_points, within_cm)
    kept = parts.groupBy(*PART).applyInPandas(simplify, parts.schema)
    # A point where two parts meet comes from both.
    return kept.select("icao24", "track_start", F.col("time").alias("time_position"), "longitude", "latitude").distinct()


def geojson_lines(points: DataFrame) -> DataFrame:
    """One GeoJSON feature as text for each track of two or more points of :func:`track_lines`."""
    by_time = F.array_sort(F.collect_list(F.struct("time_position", "longitude", "latitude")))
    tracks = points.groupBy("icao24", "track_start").agg(by_time.alias("points")).where(F.size("points") > 1)
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("icao24", "track_start", F.element_at("points", -1)["time_position"].alias("track_end")).alias("properties"),
        F.struct(
            F.lit("LineString").alias("type"),
            F.transform("points", lambda p: F.array(p["longitude"], p["latitude"])).alias("coordinates"),
        ).alias("geometry"),
    )
    return tracks.select(F.to_json(feature).alias("line"))
