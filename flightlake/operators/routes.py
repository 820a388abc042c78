"""Routes that several flights share: tracks that follow the same course from start to end.

Two tracks can only share a course if they begin close together and end close together. Tracks are therefore
dealt out by the cells of both ends, and each meets only the tracks of its own pair of cells. There a pair is compared point by
point unless other pairs have tied it together already, so a route of many similar flights takes about one comparison a flight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.columns import EARTH_RADIUS_KM
from flightlake.operators.graph import connected_components
from flightlake.operators.lines import track_points
from flightlake.operators.silver import filter_airborne
from flightlake.workspace import checkpoint_root

TRACK = ("icao24", "start_time")


def flown_tracks(positions: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Airborne tracks, one row each, with their coordinates in the order of time.

    A track has at most one point a second, so a row grows with the time flown without a gap, not with the fleet.
    """
    points = track_points(filter_airborne(positions, null_is_ground=False), gap_s)
    by_time = F.array_sort(F.collect_list(F.struct("time", "longitude", "latitude")))
    tracks = points.groupBy("icao24", F.col("track_start").alias("start_time")).agg(F.max("time").alias("end_time"), by_time.alias("points"))
    return tracks.select(*TRACK, "end_time", F.col("points.longitude").alias("longitudes"), F.col("points.latitude").alias("latitudes"))


def _axes(end: int) -> list[Column]:
    """The first (1) or last (-1) point of a track in space, in km from the centre of the earth."""
    longitude, latitude = (F.radians(F.element_at(c, end)) for c in ("longitudes", "latitudes"))
    axes = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return [EARTH_RADIUS_KM * axis for axis in axes]


def _with_each(cells: Column, places: Column) -> Column:
    """Every cell with every place put behind it."""
    return F.flatten(F.transform(cells, lambda cell: F.transform(places, lambda place: F.array_append(cell, place))))


def _meeting_cells(tracks: DataFrame, within_km: float, cell_km: float) -> DataFrame:
    """Each track with the ``cell`` of its two ends (``home``), and with all other cells that lie within reach of them."""
    axes = [*_axes(1), *_axes(-1)]
    home = F.array(*[F.floor(axis / cell_km) for axis in axes])
    cells = F.array(F.array().cast("array<bigint>"))
    for axis in axes:
        reached = F.array_distinct(F.array(F.floor((axis - within_km) / cell_km), F.floor((axis + within_km) / cell_km)))
        cells = _with_each(cells, reached)
    met = tracks.select(*TRACK, F.size("longitudes").alias("points"), home.alias("home"), F.explode(cells).alias("cell"))
    return met.withColumn("home", F.col("home") == F.col("cell"))


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The haversine of the angle between points given as (longitude, latitude) in radians."""
    return np.sin((b[1] - a[1]) / 2) ** 2 + np.cos(a[1]) * np.cos(b[1]) * np.sin((b[0] - a[0]) / 2) ** 2


def same_course(a: np.ndarray, b: np.ndarray, limit: float) -> bool:
    """Whether two walkers can go along ``a`` and ``b`` to their ends, point by point, and stay within ``limit`` of each other.

    For each point of ``a`` in turn, ``reached`` holds the points of ``b`` where the other walker can be by then.
    """
    places = np.arange(b.shape[1])
    reached = places == -1
    for number, point in enumerate(a.T):
        close = _apart(point, b) <= limit
        entered = close & (reached | np.append(number == 0, reached[:-1]))
        # From where the other walker enters, it can go on as long as it stays close.
        last_entry = np.maximum.accumulate(np.where(entered, places, -1))
        last_far = np.maximum.accumulate(np.where(close, -1, places))
        reached = close & (last_entry > last_far)
        if not reached.any():
            return False
    return bool(reached[-1])


def _linked(limit: float):
    def link(tracks: pd.DataFrame) -> pd.DataFrame:
        tracks = tracks.sort_values(list(TRACK), ignore_index=True)
        lines = [np.radians(np.stack([x, y])) for x, y in zip(tracks["longitudes"], tracks["latitudes"], strict=True)]
        first, last = (np.stack([line[:, end] for line in lines], axis=1) for end in (0, -1))
        home, block = tracks["home"].to_numpy(), tracks["block"].to_numpy()
        two_blocks = (block != block[0]).any()
        route = np.arange(len(lines))
        for one, line in enumerate(lines):
            near = (_apart(first[:, one], first) <= limit) & (_apart(last[:, one], last) <= limit)
            near &= (home | home[one]) & (np.arange(len(lines)) > one)
            if two_blocks:
                near &= block != block[one]
            for other in np.flatnonzero(near):
                if route[other] != route[one] and same_course(line, lines[other], limit):
                    route[route == route[other]] = route[one]
        tied = tracks.loc[route, list(TRACK)].reset_index(drop=True)
        return pd.DataFrame({**tracks[list(TRACK)], "to_icao24": tied["icao24"], "to_start": tied["start_time"]})

    return link


def common_routes(
    positions: DataFrame, within_km: float = 18.52, gap_s: int = 1800, cell_km: float = 300.0, block_points: int = 2_000_000
) -> DataFrame:
    """Every airborne track with its route, and how many tracks and aircraft share it.

    Two tracks share a route if one can be walked along beside the other, from start to end, within ``within_km``, or
    if other tracks link them so. Direction matters, time and speed don't. A route is named after its first
    track by address and start. Tracks of one pair of cells with more than ``block_points`` points are compared in
    blocks, each pair of blocks in a task of its own.
    """
    if cell_km < 2 * within_km:
        raise ValueError("cell_km must be at least twice within_km")
    checkpoint_root(positions.sparkSession)
    tracks = flown_tracks(positions, gap_s).checkpoint()
    cells = _meeting_cells(tracks, within_km, cell_km)
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum("points") / block_points).alias("blocks"))
    own, other = F.pmod(F.xxhash64(*TRACK), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = cells.join(shared.where("n > 1"), "cell").select(*TRACK, "cell", "home", own.alias("block"), other.alias("other"))
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other")
    limit = float(np.sin(within_km / EARTH_RADIUS_KM / 2) ** 2)
    links = (
        dealt.join(tracks.drop("end_time"), list(TRACK))
        .groupBy("cell", "i", "j")
        .applyInPandas(_linked(limit), "icao24 string, start_time long, to_icao24 string, to_start long")
        .select(F.struct(*TRACK).alias("a"), F.struct(F.col("to_icao24").alias("icao24"), F.col("to_start").alias("start_time")).alias("b"))
    )
    routes = connected_components(links).select("node.*", F.col("component").alias("first"))
    named = tracks.select(*TRACK, "end_time").join(routes, list(TRACK), "left")
    first = F.coalesce("first", F.struct(*TRACK))
    named = named.select(*TRACK, "end_time", F.concat_ws("-", first["icao24"], first["start_time"]).alias("route"))
    sizes = named.groupBy("route").agg(
        F.count(F.lit(1)).alias("route_tracks"), F.count_distinct("icao24").alias("route_aircraft")
    )
    return named.join(sizes, "route").select(*TRACK, "end_time", "route", "route_tracks", "route_aircraft")
