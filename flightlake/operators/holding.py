"""Holding patterns: aircraft that fly full circles at one altitude, from dense position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.sequence import running_count, with_previous
from flightlake.operators.silver import filter_airborne
from flightlake.workspace import checkpoint_root

_CIRCLE = 36_000  # hundredths of a degree


def _points(positions: DataFrame) -> DataFrame:
    return filter_airborne(positions, null_is_ground=False).where(
        F.col("icao24").isNotNull()
        & F.col("time_position").isNotNull()
        & F.col("true_track").between(0, 360)
        & F.col("baro_altitude").isNotNull()
        & ~F.isnan("baro_altitude")
    ).select("icao24", F.col("time_position").alias("time"), "true_track", "baro_altitude")


def _earliest_start(recent: Column, within_m: float, turned: Column) -> Column:
    """The earliest of the ``recent`` points, read back from the newest, from which a loop leads to the newest."""

    def step(seen: Column, point: Column) -> Column:
        low, high = F.least(seen["low"], point["altitude"]), F.greatest(seen["high"], point["altitude"])
        loop = (high - low <= within_m) & (point["leg"] == F.col("leg")) & (turned - point["heading"] >= _CIRCLE)
        start = F.when(loop, point["time"]).otherwise(seen["start"])
        return F.struct(low.alias("low"), high.alias("high"), start.alias("start"))

    newest = F.struct(
        F.col("altitude").alias("low"), F.col("altitude").alias("high"), F.lit(None).cast("bigint").alias("start")
    )
    return F.aggregate(F.reverse(recent), newest, step, lambda seen: seen["start"])


def holding_patterns(
    positions: DataFrame, within_s: int = 300, within_m: float = 100.0, gap_s: int = 60, bucket_s: int = 3600
) -> DataFrame:
    """One row for each holding pattern: aircraft, direction, first and last time, points and degrees turned.

    A loop is a stretch of airborne points, at most ``gap_s`` apart, that turns through at least 360 degrees one way
    within ``within_s`` at altitudes at most ``within_m`` apart. Only turns between its own points count. Loops of one
    direction that share a point are one pattern. Of several reports for one second the one with the lowest
    heading, then altitude, counts.

    Each aircraft's time is cut into buckets of ``bucket_s``, which also get the points up to ``within_s`` away on both
    sides, so an aircraft that never lands is spread over many tasks and the points are shuffled once.
    """
    time = F.col("time")
    reach = F.sequence(F.floor((time - within_s) / bucket_s), F.floor((time + within_s) / bucket_s))
    points = (
        _points(positions)
        .withColumn("bucket", F.explode(reach))
        .repartition("icao24", "bucket")
        .groupBy("icao24", "bucket", "time")
        .agg(F.min(F.struct("true_track", "baro_altitude")).alias("report"))
    )
    track = Window.partitionBy("icao24", "bucket").orderBy("time")
    so_far, recent, soon = (
        track.rowsBetween(Window.unboundedPreceding, 0),
        track.rangeBetween(-within_s, 0),
        track.rangeBetween(0, within_s),
    )
    course = F.round(F.col("report.true_track") * 100).cast("bigint")
    change = course - F.lag(course).over(track)
    half = _CIRCLE // 2 - 1
    turns = points.select(
        "icao24",
        "bucket",
        "time",
        F.col("report.baro_altitude").alias("altitude"),
        F.lag("time").over(track).alias("before"),
        F.coalesce(F.pmod(change + half, F.lit(_CIRCLE)) - half, F.lit(0)).alias("turn"),
    )
    headings = turns.withColumns(
        {
            "leg": F.sum((time - F.col("before") > gap_s).cast("int")).over(so_far),
            "heading": F.sum("turn").over(so_far),
        }
    ).withColumn("leg", F.coalesce("leg", F.lit(0)))
    swings = headings.withColumns({"least": F.min("heading").over(recent), "most": F.max("heading").over(recent)})
    circles = F.greatest(F.col("heading") - F.col("least"), F.col("most") - F.col("heading")) >= _CIRCLE
    # Only points shortly before the end of a full turn, at any altitude, can be in a loop; most flights have none.
    windows = (
        swings.withColumn("circles", F.max(circles).over(soon))
        .where("circles")
        .withColumn("recent", F.collect_list(F.struct("time", "heading", "altitude", "leg")).over(recent))
    )
    mirrored = F.transform("recent", lambda p: p.withField("heading", -p["heading"]))
    heading = F.col("heading")
    loops = windows.select(
        *headings.columns,
        F.when(heading - F.col("least") >= _CIRCLE, _earliest_start(F.col("recent"), within_m, heading)).alias("right"),
        F.when(F.col("most") - heading >= _CIRCLE, _earliest_start(mirrored, within_m, -heading)).alias("left"),
    )
    # A step from one point to the next belongs to a pattern if a loop that ends soon began before it.
    inside = {way: F.when(F.min(way).over(soon) < time, F.lit(way)) for way in ("right", "left")}
    checkpoint_root(positions.sparkSession)
    steps = (
        loops.select("*", F.array_compact(F.array(*inside.values())).alias("ways"))
        .where(F.col("bucket") == F.floor(time / bucket_s))
        .select("icao24", F.explode("ways").alias("direction"), "before", "time", "turn")
        .select(F.struct("icao24", "direction").alias("flight"), "before", "time", "turn")
        .checkpoint()
    )
    ordered = with_previous(steps, "flight", ["time"], F.floor(time / 86_400), ("time",))
    begins = ~F.col("prev_time").eqNullSafe(F.col("before"))
    patterns = running_count(ordered, "flight", ["time"], begins, "pattern").groupBy("flight", "pattern")
    return patterns.agg(
        F.min("before").alias("start_time"),
        F.max("time").alias("end_time"),
        (F.count("*") + 1).alias("points"),
        (F.abs(F.sum("turn")) / 100).alias("turned_deg"),
    ).select("flight.icao24", "flight.direction", "start_time", "end_time", "points", "turned_deg")
