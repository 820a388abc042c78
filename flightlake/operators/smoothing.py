"""Clean tracks: positions that cannot be right, and an estimate of where the aircraft was.

Each point is compared with where its neighbours say it should be: every straight line through two points before or
after it gives one opinion. A wrong neighbour spoils only the lines through itself, so that a
point which a fair share of all lines supports is right, and the middle of all opinions is a good estimate for one that isn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.lines import METRES_PER_DEGREE
from flightlake.operators.positions import located_points


def _middle(values: Column) -> Column:
    """The middle one of the values; of two, the greater."""
    return F.get(F.array_sort(values), F.floor(F.size(values) / 2).cast("int"))


def _opinions(before: Column, after: Column) -> Column:
    """Where lines through two neighbours put the point: one on each side, or any two where a side has less than two."""
    time = F.col("time")

    def line(p: Column, q: Column) -> Column:
        share = (time - p["time"]) / (q["time"] - p["time"])
        return F.struct(*((p[c] + (q[c] - p[c]) * share).alias(c) for c in ("longitude", "latitude")))

    across = F.flatten(F.transform(before, lambda p: F.transform(after, lambda q: line(p, q))))
    every = F.concat(before, after)
    later = F.transform(every, lambda p, i: F.transform(F.slice(every, i + 2, F.size(every)), lambda q: line(p, q)))
    return F.when(F.least(F.size(before), F.size(after)) >= 2, across).otherwise(F.flatten(later))


def smoothed_tracks(
    positions: DataFrame,
    tolerance_m: float = 1000.0,
    support: float = 0.25,
    neighbours: int = 3,
    reach_s: int = 60,
    bucket_s: int = 3600,
) -> DataFrame:
    """Every point with ``outlier`` and the estimated ``longitude`` and ``latitude``.

    A point is an outlier if less than the share ``support`` of the lines through up to ``neighbours`` points on
    each side, at most ``reach_s`` away, pass it within ``tolerance_m``. An outlier is put where the lines meet
    it; others stay where they were reported. A point with less than two neighbours can't be judged.

    Each aircraft's time is cut into buckets of ``bucket_s``, which also get the points up to ``reach_s`` away on both sides.
    """
    time = F.col("time")
    buckets = F.sequence(F.floor((time - reach_s) / bucket_s), F.floor((time + reach_s) / bucket_s))
    points = located_points(positions).select("icao24", "time", "at.longitude", "at.latitude", F.explode(buckets).alias("bucket"))
    track, point = Window.partitionBy("icao24", "bucket").orderBy("time"), F.struct("time", "longitude", "latitude")

    def near(first: int, last: int) -> Column:
        return F.collect_list(point).over(track.rowsBetween(first, last))

    around = points.withColumns({"before": near(-neighbours, -1), "after": near(1, neighbours)})
    around = around.where(F.col("bucket") == F.floor(time / bucket_s))
    close = [F.filter(side, lambda p: F.abs(p["time"] - time) <= reach_s) for side in ("before", "after")]
    judged = around.withColumns({"before": close[0], "after": close[1]}).withColumn("lines", _opinions(F.col("before"), F.col("after")))

    def off(place: Column) -> Column:
        east = (place["longitude"] - F.col("longitude")) * F.cos(F.radians("latitude"))
        return METRES_PER_DEGREE * F.hypot(east, place["latitude"] - F.col("latitude"))

    supporting = F.size(F.filter("lines", lambda place: off(place) <= tolerance_m))
    judged = judged.withColumn("outlier", (F.size("lines") > 0) & (supporting < support * F.size("lines")))
    estimates = {c: F.when(F.col("outlier"), _middle(F.col("lines")[c])).otherwise(F.col(c)) for c in ("longitude", "latitude")}
    return judged.select("icao24", time.alias("time_position"), *(e.alias(c) for c, e in estimates.items()), "outlier")
