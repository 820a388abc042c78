"""Property tests of column builders against plain-Python statements of the rules."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake.functions.columns import classify_region, epoch_to_iso, exact_mean, strip_callsign
from flightlake.schemas import FALLBACK_REGION, REGION_BOXES

EDGES = [-34.0, -25.5, -25.0, -22.0, -18.0, -14.0, -5.5, -1.0, 6.0, -74.0, -61.0, -58.0, -50.0, -48.0, -46.0, -39.0]
coordinate = st.one_of(st.sampled_from(EDGES), st.floats(min_value=-80, max_value=10, allow_nan=False), st.just(float("nan")))
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def first_box(lat, lon):
    for b in REGION_BOXES:
        if b.lat_min <= lat <= b.lat_max and b.lon_min <= lon <= b.lon_max:
            return b.label
    return FALLBACK_REGION


@SETTINGS
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=40))
def test_region_is_first_matching_box(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r[0] for r in df.select(classify_region("lat", "lon")).collect()]
    assert got == [first_box(lat, lon) for lat, lon in points]


def half_up(q: Fraction, step: Fraction) -> float:
    units = Decimal(q.numerator) / Decimal(q.denominator) / Decimal(step.numerator) * Decimal(step.denominator)
    return float(units.quantize(Decimal(1), rounding=ROUND_HALF_UP) * Decimal(step.numerator) / Decimal(step.denominator))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50000, max_value=150000)), min_size=1, max_size=30))
def test_exact_mean_of_tenths(spark, tenths):
    values = [None if t is None else t / 10 for t in tenths]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_mean("x", 10, 10)).first()[0]
    present = [Fraction(t, 10) for t in tenths if t is not None]
    if not present:
        assert got is None
        return
    want = half_up(sum(present) / len(present), Fraction(1, 10)) + 0.0
    assert got == want and not (got == 0 and math.copysign(1, got) < 0)


@SETTINGS
@given(st.lists(st.text(alphabet=" \t  ABC1", max_size=8), min_size=1, max_size=20))
def test_callsign_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in df.select(strip_callsign("c")).collect()] == [t.strip() for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(0), st.integers(min_value=1, max_value=4_000_000_000)), min_size=1, max_size=20))
def test_epoch_text(spark, epochs):
    import datetime as dt

    df = spark.createDataFrame([(e,) for e in epochs], "e bigint")
    got = [r[0] for r in df.select(epoch_to_iso(F.col("e"))).collect()]
    want = [
        "?" if not e else dt.datetime.fromtimestamp(e, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        for e in epochs
    ]
    assert got == want
