"""Streaming jobs over bronze: final results equal the batch definition, and a
second run on the same checkpoint changes nothing."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake.functions.columns import classify_region, infer_on_ground
from flightlake.sources.tables import read_bronze
from flightlake.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def _twice(run, spark, root, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    results = []
    for _ in range(2):
        run(spark, streams.bronze_stream(spark, root), out, ckpt)
        results.append(out)
    return out


def test_stream_hourly_traffic(spark, root, tmp_path):
    out = _twice(streams.hourly_traffic_stream, spark, root, tmp_path)
    got = Counter(rows_of_spark(spark.read.parquet(out).select("ingest_date", "hour", "region", "observations", "airborne")))
    b = read_bronze(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    want = Counter(
        rows_of_spark(
            b.groupBy("ingest_date", "hour", classify_region("latitude", "longitude").alias("region")).agg(
                F.count(F.lit(1)), F.count_if(~infer_on_ground("on_ground", "velocity", "baro_altitude"))
            )
        )
    )
    assert got == want


def test_stream_dedup_positions(spark, root, tmp_path):
    out = _twice(streams.dedup_positions_stream, spark, root, tmp_path)
    got = rows_of_spark(streams.read_first_copies(spark, out))
    assert len(got) == len({(r[0], r[1]) for r in got})
    b = read_bronze(spark, root).where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
    want = rows_of_spark(b.groupBy("icao24", "time_position").agg(F.min("ingestion_ts")))
    assert Counter(got) == Counter(want)


def _sessions_by_hand(rows, gap=1800):
    by_aircraft = {}
    for icao, t in rows:
        by_aircraft.setdefault(icao, []).append(t)
    out = set()
    for icao, ts in by_aircraft.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                out.add((icao, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.add((icao, start, last, n))
    return out


def test_stream_flight_sessions(spark, root, tmp_path):
    out = _twice(streams.flight_sessions_stream, spark, root, tmp_path)
    got = {
        (r.icao24, int(r.session_start.timestamp()), int(r.last_event.timestamp()), r.events)
        for r in spark.read.parquet(out).collect()
    }
    rows = [
        (r.icao24, r.time_position)
        for r in read_bronze(spark, root)
        .where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
        .select("icao24", "time_position")
        .collect()
    ]
    assert got == _sessions_by_hand(rows)


def _landed(spark, folder, number, rows):
    """Made-up positions, as a new file of the streamed table."""
    schema = "icao24 string, time_position bigint, ingestion_ts timestamp"
    data = [(icao, t, dt.datetime(2025, 6, 1, hour)) for icao, t, hour in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/part={number}")
    return spark.readStream.schema(schema).parquet(f"{folder}/part=*")


def test_sessions_break_at_exactly_the_gap(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for number, rows in enumerate([[("a1", 0, 1), ("a1", 3599, 1)], [("a1", 1800, 2)]]):
        streams.flight_sessions_stream(spark, _landed(spark, tmp_path / "in", number, rows), out, ckpt)
    got = {(int(r.session_start.timestamp()), r.events) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 1), (1800, 2)}


def test_known_position_is_emitted_again_only_for_an_earlier_copy(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    emitted = []
    for number, rows in enumerate([[("a1", 0, 5), ("a1", 0, 6)], [("a1", 0, 7), ("b2", 0, 7)], [("a1", 0, 4)]]):
        streams.dedup_positions_stream(spark, _landed(spark, tmp_path / "in", number, rows), out, ckpt)
        emitted.append(streams.emitted_copies(spark, out).count())
    assert emitted == [1, 2, 3]
    assert {(r.icao24, r.first_ingestion_ts.hour) for r in streams.read_first_copies(spark, out).collect()} == {
        ("a1", 4),
        ("b2", 7),
    }
