"""Physical plan checks: pushdown, pruning, partial aggregation, top-1 limits
before the shuffle, no Python in the core path and no nested-loop joins."""

import contextlib
import io

import pytest

from flightlake import catalog
from flightlake.operators import gold
from flightlake.operators.silver import silver_from_bronze
from flightlake.sources.tables import read_bronze, read_silver
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/sf0.01"


def test_silver_dedup_limits_before_and_after_the_shuffle(spark, root):
    p = plan(silver_from_bronze(read_bronze(spark, root)))
    assert p.count("WindowGroupLimit") >= 4  # both limits, in the tree and in the details
    assert "IsNotNull(latitude)" in p and "IsNotNull(longitude)" in p
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "squawk" not in read_schema and "geo_altitude" not in read_schema


def test_hourly_traffic_prunes_and_aggregates_partially(spark, root):
    p = plan(gold.hourly_traffic(read_silver(spark, root)))
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("callsign", "heading_deg", "latitude", "ingestion_ts"):
        assert unused not in read_schema
    assert p.count("HashAggregate") >= 4
    assert "EvalPython" not in p


def test_slicer_reaches_the_scan(spark, root):
    p = plan(gold.slice_facts(read_silver(spark, root)))
    assert "In(region" in p or "region IN" in p


CHEAP_QUERIES = [
    "hourly_traffic", "star_join_traffic", "slice_facts", "country_share_by_region", "region_day_over_day",
    "rolling_24h_region_traffic", "weekday_hour_profile", "traffic_forecast", "collection_gaps",
    "approx_country_heavy_hitters", "dedup_audit", "flight_segments", "aircraft_callsign_history",
    "shared_address_conflicts", "duplicate_payloads", "snapshot_top_countries",
]


@pytest.mark.parametrize("name", CHEAP_QUERIES)
def test_no_nested_loop_or_cartesian_joins(spark, name):
    p = plan(getattr(catalog, name)(spark, f"{data_dir()}/sf0.001"))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_dimensions_are_broadcast_at_run_time(spark, root):
    df = catalog.star_join_traffic(spark, root)
    df.collect()
    final = plan(df)
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final
