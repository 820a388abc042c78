"""Holding patterns against a plain search of all stretches, and on small tracks with known results."""

import math
from itertools import pairwise

import pytest

from flightlake import catalog
from flightlake.operators.holding import holding_patterns
from flightlake.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "icao24 string, time_position long, true_track double, baro_altitude double, on_ground boolean"


def plain_search(rows):
    """Tries every stretch of every aircraft."""
    tracks = {}
    for icao24, time, heading, altitude, on_ground in rows:
        if None in (icao24, time, heading, altitude) or on_ground or not 0 <= heading <= 360 or math.isnan(altitude):
            continue
        track = tracks.setdefault(icao24, {})
        track[time] = min(track.get(time, (999, 0)), (heading, altitude))
    found = []
    for icao24, track in tracks.items():
        times = sorted(track)
        courses = [round(track[t][0] * 100) for t in times]
        turns = [0] + [180_00 - (180_00 - (b - a)) % 360_00 for a, b in pairwise(courses)]
        for direction, sign in (("right", 1), ("left", -1)):
            loops = []
            for i, start in enumerate(times):
                total, low, high = 0, track[start][1], track[start][1]
                for j in range(i + 1, len(times)):
                    low, high = min(low, track[times[j]][1]), max(high, track[times[j]][1])
                    if times[j] - times[j - 1] > 60 or times[j] - start > 300 or high - low > 100:
                        break
                    total += sign * turns[j]
                    if total >= 360_00:
                        loops.append((i, j))
            joined = []
            for i, j in loops:
                if joined and i <= joined[-1][1]:
                    joined[-1][1] = max(j, joined[-1][1])
                else:
                    joined.append([i, j])
            for i, j in joined:
                turned = abs(sum(turns[i + 1 : j + 1])) / 100
                found.append((icao24, direction, times[i], times[j], j - i + 1, turned))
    return sorted(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_plain_search(spark, folder):
    root = f"{data_dir()}/{folder}"
    columns = ["icao24", "time_position", "true_track", "baro_altitude", "on_ground"]
    expected = plain_search(read_table(spark, root, "dense_states").select(columns).collect())
    assert expected
    assert sorted(map(tuple, catalog.holding_patterns(spark, root).collect())) == expected


def test_small_tracks(spark):
    # Made-up tracks: circles of 12 steps of 30 degrees, over the border of an hour.
    def circle(icao24, start, step_s, turn, steps=12, climb=0.0):
        return [(icao24, start + i * step_s, float(i * turn % 360), 1000.0 + i * climb, None) for i in range(steps + 1)]

    rows = circle("right", 3500, 25, 30) + circle("left", 3500, 10, -30, steps=30)
    rows += circle("slow", 3500, 26, 30) + circle("climbs", 3500, 10, 30, climb=9.0) + circle("short", 3500, 10, 30, steps=11)
    rows += circle("joined", 0, 10, 30) + circle("joined", 130, 10, 30)
    rows += circle("twice", 0, 10, 30) + [(i, t, h, a + 200, g) for i, t, h, a, g in circle("twice", 130, 10, 30)]
    rows += circle("broken", 0, 10, 30, steps=6) + [(i, t + 61, h, a, g) for i, t, h, a, g in circle("broken", 0, 10, 30)[7:]]
    rows += [(None, 0, 0.0, 0.0, None), ("right", None, 0.0, 0.0, None), ("right", 3510, -1.0, 0.0, None)]
    rows += [("right", 3512, 0.0, 0.0, True), ("right", 3514, 10.0, float("nan"), None), ("right", 3525, 31.0, 0.0, None)]
    expected = [
        ("joined", "right", 0, 250, 26, 720.0),
        ("left", "left", 3500, 3800, 31, 900.0),
        ("right", "right", 3500, 3800, 13, 360.0),
        ("twice", "right", 0, 120, 13, 360.0),
        ("twice", "right", 130, 250, 13, 360.0),
    ]
    assert plain_search(rows) == expected
    table = spark.createDataFrame(rows + rows, SCHEMA)
    assert sorted(map(tuple, holding_patterns(table).collect())) == expected
    assert holding_patterns(table.limit(0)).collect() == []
