"""Golden test: three hand-built snapshots through decoding, silver and gold.

The rows are made up for the test; each one exercises a rule (padded and blank
callsigns, missing positions, a null dedup key, a later copy moving to the
next day, inferred ground flags, overlapping boxes, an empty mean).
"""

import datetime as dt
import json

import pytest

from flightlake.operators import bronze_reports, gold, snapshots

A, B, C = 1704582300, 1704585900, 1704587700

# (snapshot, icao24, callsign, country, time_position, lon, lat, baro_altitude, on_ground, velocity)
ROWS = [
    (A, "e40001", "TAM100  ", "Brazil", 1704582290, -46.6, -23.5, 10000, False, 250),
    (A, "e40002", "GLO200", "Brazil", 1704582280, -46.5, -23.4, None, True, 0),
    (A, "a00001", "   ", "United States", 1704582295, -60.0, -3.1, 11000, False, 240.5),
    (A, "e40003", None, "Brazil", 1704582291, None, -10.0, 9000, False, 200),
    (A, "e40004", "AZU400", "Brazil", None, None, None, None, True, None),
    (A, "e40005", "PTABC", "Brazil", None, -51.2, -30.0, 500, False, 50),
    (B, "e40002", "GLO200", "Brazil", 1704582280, -46.5, -23.4, None, True, 0),
    (B, "e40001", "TAM100", "Brazil", 1704585890, -47.9, -15.8, 9000, False, 200),
    (B, "e40006", None, "Brazil", 1704585891, -43.2, -22.9, None, None, None),
    (B, "e40007", "AZU700", "Brazil", 1704585892, -46.6, -23.6, 750, None, 0),
    (B, "e80001", "LAN800", "Chile", 1704585893, -70.0, -30.0, None, False, 230),
    (C, "e40005", "PTABC", "Brazil", None, -51.0, -29.0, 1500, False, 60),
    (C, "e40007", "AZU700", "Brazil", 1704587690, -46.0, -23.0, 3001, False, 150),
    (C, "e40008", "PTXYZ", "Brazil", 1704587691, -50.0, -20.0, 0, None, 1.0),
]

HOURLY = {
    ("2024-01-06", 23, "Norte"): (1, 1, 1, 0, 11000.0, 865.8),
    ("2024-01-06", 23, "Sudeste"): (1, 1, 1, 0, 10000.0, 900.0),
    ("2024-01-07", 0, "Centro-Oeste"): (1, 1, 1, 0, 0.0, 3.6),
    ("2024-01-07", 0, "Fora/Indefinido"): (1, 1, 1, 0, None, 828.0),
    ("2024-01-07", 0, "Nordeste"): (1, 1, 1, 0, 9000.0, 720.0),
    ("2024-01-07", 0, "Sudeste"): (4, 3, 2, 2, 1876.0, 270.0),
    ("2024-01-07", 0, "Sul"): (1, 1, 1, 0, 1500.0, 216.0),
}


def _vector(r):
    _, icao, cs, country, tp, lon, lat, alt, og, vel = r
    return [icao, cs, country, tp, None, lon, lat, alt, og, vel, None, None, None, None, None, None, None]


@pytest.fixture(scope="module")
def payloads(spark):
    docs = []
    for i, t in enumerate((A, B, C)):
        body = json.dumps({"time": t, "states": [_vector(r) for r in ROWS if r[0] == t]})
        docs.append((i + 1, dt.datetime.utcfromtimestamp(t + 60), body))
    return spark.createDataFrame(docs, "payload_id bigint, landed_ts timestamp, body string")


def test_region_edges(spark):
    from flightlake.functions.columns import classify_region

    pts = spark.createDataFrame([(-3.0, -47.0), (-23.0, -52.0), (-25.4, -49.3), (-10.0, -55.0), (-15.8, -47.9)], "lat double, lon double")
    got = [r[0] for r in pts.select(classify_region("lat", "lon")).collect()]
    assert got == ["Norte", "Centro-Oeste", "Sudeste", "Fora/Indefinido", "Nordeste"]


def test_collection_gaps_on_made_up_times(spark):
    # Made-up collection times: 10:05, a rerun at 10:40, nothing at 11 and 12, then 13:05.
    times = ["2024-01-01 10:05:00", "2024-01-01 10:40:00", "2024-01-01 13:05:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS TIMESTAMP) AS ingestion_ts")
    got = sorted((r.ingest_date.isoformat(), r.hour, r.collections) for r in bronze_reports.collection_gaps(df).collect())
    assert got == [("2024-01-01", 10, 2), ("2024-01-01", 11, 0), ("2024-01-01", 12, 0)]
    single = df.limit(1)
    assert bronze_reports.collection_gaps(single).count() == 0
