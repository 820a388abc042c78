"""Close encounters and traffic by area, on small rows with known results."""

import json

from flightlake import catalog
from flightlake.operators import areas, encounters
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_encounters_match_sql(spark):
    for folder in ("odd", "sf0.01"):
        got = rows_of_spark(catalog.separation_losses(spark, f"{data_dir()}/{folder}"))
        assert got
        assert_same_rows(got, rows_of_sql(duck(f"{data_dir()}/{folder}"), encounters.SEPARATION_LOSSES_SQL))


def test_encounters_across_date_line_and_gap(spark):
    # Made-up tracks: two aircraft on both sides of the date line, then again 60 and 61 seconds later.
    rows = [(i, t, 89.0, lon, 1000.0, None) for t in (0, 60, 121) for i, lon in (("b", 179.99), ("a", -179.99))]
    rows += [("c", 0, 89.0, 180.0, 1300.0, None), ("d", 0, 89.0, 180.0, 1000.0, True), (None, 0, 89.0, 180.0, 1000.0, None)]
    schema = "icao24 string, time_position long, latitude double, longitude double, baro_altitude double, on_ground boolean"
    got = encounters.separation_losses(spark.createDataFrame(rows + rows, schema)).collect()
    assert sorted(tuple(r)[:4] for r in got) == [("a", "b", 0, 60), ("a", "b", 121, 121)]


def test_area_shapes(spark, tmp_path):
    def square(west, south, size):
        e, n = west + size, south + size
        return [[west, south], [e, south], [e, n], [west, n], [west, south]]

    shapes = {
        "ring": ("Polygon", [square(0, 0, 6), square(2, 2, 2)]),
        "parts": ("MultiPolygon", [[square(6, 0, 1)], [square(10, 0, 1)]]),
        "notch": ("Polygon", [[[0, 10], [4, 10], [4, 14], [2, 11], [0, 14], [0, 10]]]),
    }
    features = [{"properties": {"name": n}, "geometry": {"type": t, "coordinates": c}} for n, (t, c) in shapes.items()]
    (tmp_path / "areas.json").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    nan = float("nan")
    points = [(1.0, 1.0, "ring"), (3.0, 3.0, None), (2.0, 3.0, "ring"), (6.0, 0.5, "parts"), (10.5, 0.5, "parts"), (8.5, 0.5, None)]
    points += [(2.0, 12.0, None), (0.5, 12.0, "notch"), (3.5, 12.0, "notch"), (2.0, 10.5, "notch"), (nan, 1.0, None), (1.0, nan, None)]
    for cell in (1.0, 0.7, 20.0):
        rows = [(str(i), "2025-06-01", x, y) for i, (x, y, _) in enumerate(points)]
        silver = spark.createDataFrame(rows, "icao24 string, ingest_date string, longitude double, latitude double")
        got = {r.area: r.observations for r in areas.area_traffic(silver, areas.read_areas(spark, str(tmp_path)), cell).collect()}
        assert got == {"ring": 2, "parts": 2, "notch": 3, "Fora/Indefinido": 5}
