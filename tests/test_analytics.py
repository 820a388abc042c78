"""Jobs without an exact SQL statement: checked against brute force, error
bounds or held-out accuracy."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake import catalog
from flightlake.operators import graph, traffic
from flightlake.sources.tables import read_silver
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return f"{data_dir()}/{request.param}"


def _components_by_hand(addresses, edges):
    parent = {a: a for a in addresses}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for a, c in edges:
        if c in first:
            ra, rb = find(a), find(first[c])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first[c] = a
    groups = {}
    for a in addresses:
        groups.setdefault(find(a), []).append(a)
    calls = {}
    for a, c in edges:
        calls.setdefault(find(a), set()).add(c)
    out = set()
    for members in groups.values():
        gid = min(members)
        for a in members:
            out.add((a, gid, len(members), len(calls.get(find(a), ()))))
    return out


def test_callsign_address_groups(spark, root):
    silver = read_silver(spark, root)
    rows = silver.select("icao24", "callsign").collect()
    addresses = {r.icao24 for r in rows if r.icao24 is not None}
    edges = {(r.icao24, r.callsign) for r in rows if r.icao24 is not None and r.callsign not in (None, "")}
    got = set(rows_of_spark(catalog.callsign_address_groups(spark, root)))
    assert got == _components_by_hand(addresses, edges)


def test_label_propagation_on_a_chain(spark):
    # Made-up chain a5-c1-a4-c2-a3-c3-a2-c4-a1 plus an isolated address.
    edges = [("a5", "c1"), ("a4", "c1"), ("a4", "c2"), ("a3", "c2"), ("a3", "c3"), ("a2", "c3"), ("a2", "c4"), ("a1", "c4")]
    silver = spark.createDataFrame(edges + [("z9", None)], "icao24 string, callsign string")
    got = {r.icao24: (r.group_id, r.group_size, r.callsigns) for r in graph.callsign_address_groups(silver).collect()}
    assert got == {**{a: ("a1", 5, 4) for a in ("a1", "a2", "a3", "a4", "a5")}, "z9": ("z9", 1, 0)}


def test_approx_distinct_within_bounds(spark, root):
    silver = read_silver(spark, root)
    approx = {(r.ingest_date, r.hour, r.region): r for r in traffic.approx_hourly_distinct_aircraft(silver).collect()}
    exact = {
        (r.ingest_date, r.hour, r.region): r
        for r in silver.groupBy("ingest_date", "hour", "region")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("icao24").alias("x"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    close = 0
    for k, e in exact.items():
        a = approx[k]
        assert a.observations == e.n
        assert math.floor(0.85 * e.x) <= a.approx_distinct_aircraft <= math.ceil(1.15 * e.x)
        close += math.floor(0.95 * e.x) <= a.approx_distinct_aircraft <= math.ceil(1.05 * e.x)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_bounds(spark, root):
    silver = read_silver(spark, root)
    values = {}
    for r in silver.where(~F.col("on_ground") & F.col("altitude_m").isNotNull()).select("region", "altitude_m").collect():
        if not math.isnan(r.altitude_m):
            values.setdefault(r.region, []).append(r.altitude_m)
    for r in traffic.approx_altitude_quantiles(silver).collect():
        xs = sorted(values[r.region])
        n = len(xs)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50_m), (0.9, r.p90_m), (0.99, r.p99_m)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert xs[lo - 1] <= got <= xs[hi - 1]


def test_sampled_share_within_bounds_and_repeatable(spark, root):
    silver = read_silver(spark, root)
    n = Counter(r.region for r in silver.select("region").collect())
    f = 0.01
    first = traffic.sampled_region_share(silver, f, seed=5).collect()
    again = traffic.sampled_region_share(silver, f, seed=5).collect()
    assert sorted(first) == sorted(again)
    for r in first:
        bound = 4 * math.sqrt(n[r.region] * (1 - f) / f) + 1 / f
        assert abs(r.estimated_observations - n[r.region]) <= bound


def _close(a, b):
    """Equal multisets with doubles rounded to 6 decimals (summation order may differ)."""
    def key(row):
        return tuple(round(x, 6) if isinstance(x, float) else x for x in row)

    return Counter(key(r) for r in a.elements()) == Counter(key(r) for r in b.elements())
