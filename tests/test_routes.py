"""Common routes equal a plain comparison of all pairs of tracks, and follow direction, chains and blocks."""

import math
from collections import defaultdict

import pytest

from flightlake.operators.routes import common_routes
from flightlake.sources.tables import read_table

SCHEMA = "icao24 string, time_position long, longitude double, latitude double, on_ground boolean"


def _km(a, b):
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def _together(a, b):
    """Every pair of places that two walkers can be at, one after another."""
    can = {(0, 0)} if _km(a[0], b[0]) <= 18.52 else set()
    for i in range(len(a)):
        for j in range(len(b)):
            if {(i - 1, j), (i, j - 1), (i - 1, j - 1)} & can and _km(a[i], b[j]) <= 18.52:
                can.add((i, j))
    return (len(a) - 1, len(b) - 1) in can


def _plain_routes(rows):
    points = defaultdict(dict)
    for address, time, x, y, ground in rows:
        if ground or None in (address, time, x, y) or math.isnan(x) or math.isnan(y):
            continue
        points[address][time] = min(points[address].get(time, (x, y)), (x, y))
    tracks = {}
    for address, found in points.items():
        before = start = None
        for time in sorted(found):
            if before is None or time - before > 1800:
                start = time
                tracks[address, start] = []
            tracks[address, start].append((time, found[time]))
            before = time
    lines = {track: [at for _, at in found] for track, found in tracks.items()}
    route = {track: track for track in tracks}
    for a in sorted(tracks):
        for b in sorted(tracks):
            if a < b and route[a] != route[b] and _together(lines[a], lines[b]):
                least, other = sorted((route[a], route[b]))
                route = {track: least if name == other else name for track, name in route.items()}
    members = defaultdict(list)
    for track, name in route.items():
        members[name].append(track)
    return {
        (*track, tracks[track][-1][0], f"{name[0]}-{name[1]}", len(members[name]), len({address for address, _ in members[name]}))
        for track, name in route.items()
    }


def _line(address, begin, places, ground=False):
    return [(address, begin + 60 * i, float(x), float(y), ground) for i, (x, y) in enumerate(places)]


def _made_up_flights():
    """Flights made up for the test: along one course, back, in a chain of near ones, with a detour, and odd rows."""
    course = [(-50 + 0.1 * i, -10 + 0.02 * i) for i in range(30)]
    rows = _line("a1", 0, course) + _line("a1", 10_000, course[::-1]) + _line("a2", 500, course[::2] + course[-1:])
    for number in range(1, 4):
        rows += _line(f"b{number}", 0, [(x, y + 0.15 * number) for x, y in course])
    rows += _line("c1", 0, [*course[:15], (-48.5, -8.0), *course[15:]])
    # Along the antimeridian and over a pole, neighbours have very different longitudes.
    rows += _line("d1", 0, [(179.95, 1), (179.95, 1.1)]) + _line("d2", 0, [(-179.95, 1), (-179.95, 1.1)])
    rows += _line("e1", 0, [(0, 89.95)]) + _line("e2", 0, [(180, 89.95)])
    rows += _line("f1", 0, course, ground=True) + _line("f2", 0, course[:1] * 3, ground=None)
    rows += [(None, 1, -50.0, -10.0, False), ("g1", None, -50.0, -10.0, False), ("g1", 5, math.nan, -10.0, False), ("g1", 5, None, 1.0, False)]
    return rows + [("a1", 0, -50.1, -10.0, False), ("a1", 0, -50.1, -10.0, False)]


@pytest.mark.parametrize("options", [{}, {"block_points": 40}, {"cell_km": 38.0}])
def test_routes_of_made_up_flights(spark, options):
    rows = _made_up_flights()
    got = {tuple(row) for row in common_routes(spark.createDataFrame(rows, SCHEMA), **options).collect()}
    assert got == _plain_routes(rows)
    route = {(row[0], row[1]): row[3] for row in got}
    assert route["a1", 0] == route["a2", 500] == route["b3", 0] != route["a1", 10_000]
    assert route["d1", 0] == route["d2", 0] and route["e1", 0] == route["e2", 0] and route["c1", 0] == "c1-0"


def test_routes_of_given_tracks(spark, odd_dir):
    positions = read_table(spark, odd_dir, "dense_states")
    rows = [tuple(row) for row in positions.select("icao24", "time_position", "longitude", "latitude", "on_ground").collect()]
    got = [tuple(row) for row in common_routes(positions).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_routes(rows)


def test_no_positions_give_no_routes(spark):
    assert common_routes(spark.createDataFrame([], SCHEMA)).count() == 0
