"""Simplified tracks against a plain recursion, and smoothed tracks on made-up flights."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlake.operators import lines, smoothing
from flightlake.sources.tables import read_table
from tests.conftest import data_dir


def plain_lines(rows):
    """Kept (icao24, track_start, time) by recursion over whole tracks."""
    best = {}
    for icao24, time, lon, lat in rows:
        if None not in (icao24, time, lon, lat) and not math.isnan(lon) and not math.isnan(lat):
            best[icao24, time] = min(best.get((icao24, time), (lon, lat)), (lon, lat))
    tracks = defaultdict(list)
    last = {}
    for (icao24, time), at in sorted(best.items()):
        if icao24 not in last or time - last[icao24][1] > 1800:
            last[icao24] = (time, time)
        last[icao24] = (last[icao24][0], time)
        tracks[icao24, last[icao24][0]].append((time, at))
    out = set()
    for (icao24, start), points in tracks.items():
        scale = math.cos(math.radians(points[0][1][1]))
        flat = [(lon * scale * 111195, lat * 111195) for _, (lon, lat) in points]

        def keep(a, b):
            out.update((icao24, start, points[i][0]) for i in (a, b))
            (ax, ay), (bx, by) = flat[a], flat[b]
            length = (bx - ax) ** 2 + (by - ay) ** 2
            far = (0, 0)
            for i in range(a + 1, b):
                x, y = flat[i]
                t = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0
                far = max(far, (round(100 * math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay))), -i))
            if far[0] > 10_000:
                keep(a, -far[1])
                keep(-far[1], b)

        keep(0, len(points) - 1)
    return out


@pytest.mark.parametrize(("name", "max_points"), [("odd", 100_000), ("odd", 40), ("sf0.01", 300)])
def test_lines_keep_what_a_plain_recursion_keeps(spark, name, max_points):
    positions = read_table(spark, f"{data_dir()}/{name}", "dense_states")
    want = plain_lines(positions.select("icao24", "time_position", "longitude", "latitude").collect())
    found = lines.track_lines(positions, max_points=max_points).cache()
    got = [(r.icao24, r.track_start, r.time_position) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    features = [json.loads(r.line) for r in lines.geojson_lines(found).collect()]
    assert sum(len(f["geometry"]["coordinates"]) for f in features) == found.count() - (
        found.groupBy("icao24", "track_start").count().where("count = 1").count()
    )
    found.unpersist()


def test_wrong_positions_are_put_back(spark):
    """A made-up flight north with two wrong positions, one of them its first, and a lone report hours later."""
    rows = [("a", 6 * i, -50.0, -10 + 0.01 * i + (0.05 if i in (0, 9) else 0)) for i in range(20)] + [("a", 50_000, 0.0, 0.0)]
    flight = spark.createDataFrame(rows, "icao24 string, time_position long, longitude double, latitude double")
    found = smoothing.smoothed_tracks(flight.union(flight.where(F.col("time_position") < 60))).orderBy("time_position").collect()
    assert [r.time_position for r in found if r.outlier] == [0, 54] and len(found) == 21
    assert all(abs(r.latitude - (-10 + 0.01 * i)) < 1e-3 for i, r in enumerate(found[:20]))
