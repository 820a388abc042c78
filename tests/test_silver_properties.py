"""Property tests: silver built by Spark equals a plain-Python rebuild on
random bronze rows, and replaying bronze changes nothing."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlake.operators.silver import silver_from_bronze
from flightlake.schemas import BRONZE, REGION_BOXES, FALLBACK_REGION
from tests.helpers import norm, rows_of_spark

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)

# Made-up bronze rows for the test: few addresses and times so keys repeat;
# nulls, NaN and box edges included.
coords = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([-34.0, -25.5, -25.0, -22.0, -18.0, -14.0, -5.5, -1.0, 6.0, -46.0, -48.0, -50.0, -39.0]),
    st.floats(min_value=-80, max_value=10, allow_nan=False),
)
row = st.tuples(
    st.sampled_from(["000000", "e40001", "e40002", None]),
    st.sampled_from(["TAM1", "", None, "GLO2"]),
    st.sampled_from([100, 200, None]),
    st.sampled_from([1, 2, None]),
    coords,
    coords,
    st.sampled_from([None, 0.0, -5.0, 750.0, 10000.0]),
    st.sampled_from([None, True, False]),
    st.sampled_from([None, 0.0, 0.5, 1.0, 250.0]),
    st.integers(min_value=0, max_value=5),
)


def region(lat, lon):
    for b in REGION_BOXES:
        if lat is not None and lon is not None and b.lat_min <= lat <= b.lat_max and b.lon_min <= lon <= b.lon_max:
            return b.label
    return FALLBACK_REGION


def by_hand(rows):
    best = {}
    for r in rows:
        icao, cs, tp, lc, lat, lon, alt, og, vel, k = r
        if lat is None or lon is None:
            continue
        ts = T0 + dt.timedelta(hours=k)
        flag = og if og is not None else ((vel or 0.0) < 1 and (alt or 0.0) <= 0)
        out = (
            icao, None if cs == "" else cs, "X", tp, lon, lat, alt,
            None if vel is None else round(vel * 3.6, 1), None, None, flag, ts, ts.date(), ts.hour, region(lat, lon),
        )
        rank = (ts, -1 if lc is None else lc)
        key = (icao, tp)
        if key not in best or rank > best[key][0] or (rank == best[key][0] and sort_key(out) < sort_key(best[key][1])):
            best[key] = (rank, out)
    return Counter(tuple(norm(x) for x in v[1]) for v in best.values())


def sort_key(out):
    return tuple((x is None, x if x == x else float("inf")) if not isinstance(x, str) else (False, x) for x in out)


def to_bronze(spark, rows):
    data = []
    for icao, cs, tp, lc, lat, lon, alt, og, vel, k in rows:
        ts = T0 + dt.timedelta(hours=k)
        data.append((icao, cs, "X", tp, lc, lon, lat, alt, og, vel, None, None, None, None, None, None, None, ts, ts.date(), ts.hour))
    return spark.createDataFrame(data, BRONZE)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_silver_equals_plain_rebuild_and_replay(spark, rows):
    bronze = to_bronze(spark, rows)
    got = Counter(rows_of_spark(silver_from_bronze(bronze)))
    assert got == by_hand(rows)
    again = Counter(rows_of_spark(silver_from_bronze(bronze.unionByName(bronze))))
    assert again == got
    assert sum(got.values()) == len({(r[0], r[3]) for r in got})
