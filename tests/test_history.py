"""Versions of the traffic report, aircraft over periods and positions at clock times."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightlake.operators import gold, history, positions
from flightlake.operators.silver import silver_from_bronze
from flightlake.sources.tables import read_bronze, read_silver, read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck, norm, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def test_versions_are_the_report_at_every_time(spark, root):
    """Reports of a few days, each built anew from what had been collected by then."""
    days = F.col("ingest_date").between("2025-06-03", "2025-06-04") | F.col("icao24").isNull()
    bronze = read_bronze(spark, root).where(days).cache()
    versions = [tuple(r) for r in history.traffic_revisions(bronze).collect()]
    assert len({(*v[:3], v[3]) for v in versions}) == len(versions)
    times = sorted(r[0] for r in bronze.select("ingestion_ts").distinct().collect())
    assert {v[3] for v in versions} <= set(times)
    for time in [*times[:: max(1, len(times) // 6)], times[-1]]:
        want = gold.hourly_traffic(silver_from_bronze(bronze.where(F.col("ingestion_ts") <= F.lit(time))))
        got = [tuple(map(norm, (*v[:3], *v[5:]))) for v in versions if v[3] <= time and (v[4] is None or v[4] > time)]
        assert Counter(got) == Counter(rows_of_spark(want))
    # A version ends when the row changes: neighbouring versions differ.
    rows = defaultdict(list)
    for v in sorted(versions, key=lambda v: (v[:3], v[3])):
        rows[v[:3]].append(v)
    for found in rows.values():
        assert all(a[4] is not None and (a[4] < b[3] or a[5:] != b[5:]) for a, b in zip(found, found[1:]))
    bronze.unpersist()


def test_a_row_can_disappear_and_return(spark):
    """Made-up copies of one position, collected in different hours."""
    columns = "icao24 string, time_position long, hour int, observed int"
    bronze = spark.createDataFrame([("a", 1, 1, 1), ("a", 1, 2, 2), ("a", 1, 1, 3), ("a", 1, 1, 4)], columns)
    filled = {name: F.lit(1.0) for name in ("longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate")}
    bronze = bronze.withColumns(
        {**filled, "callsign": F.lit("x"), "origin_country": F.lit("y"), "last_contact": F.lit(1).cast("long"), "on_ground": F.lit(False)}
    ).withColumns({"ingestion_ts": F.timestamp_seconds("observed"), "ingest_date": F.to_date(F.lit("2025-06-01"))})
    found = history.traffic_revisions(bronze).select("hour", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "observations")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 2, 1), (1, 3, None, 1), (2, 2, 3, 1)]


def test_period_aircraft_from_stored_summaries(spark, root, tmp_path):
    silver = read_silver(spark, root)
    gold.aircraft_summaries(silver).write.parquet(str(tmp_path / "summaries"))
    found = {r[:3]: r[3:] for r in map(tuple, gold.period_aircraft(spark.read.parquet(str(tmp_path / "summaries"))).collect())}
    exact, rows = defaultdict(set), Counter()
    for r in silver.select("icao24", "region", "ingest_date", F.trunc("ingest_date", "week"), F.trunc("ingest_date", "month")).collect():
        for period, start in zip(("day", "week", "month"), r[2:]):
            for region in (r.region, None):
                rows[period, start, region] += 1
                exact[period, start, region].update({r.icao24} - {None})
    assert {key: n for key, (n, _) in found.items()} == rows
    errors = [abs(found[key][1] - len(some)) / max(1, len(some)) for key, some in exact.items()]
    assert max(errors) < 0.05


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_clock_positions_match_sql(spark, name):
    folder = f"{data_dir()}/{name}"
    got = rows_of_spark(positions.clock_positions(read_table(spark, folder, "dense_states")))
    assert_same_rows(got, rows_of_sql(duck(folder), positions.CLOCK_POSITIONS_SQL))
