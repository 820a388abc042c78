"""Column builders shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.schemas import FALLBACK_REGION, REGION_BOXES, Box

# Mean earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088

# Unicode white space stripped from callsigns; Spark's trim only removes spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{0085}\x{001C}-\x{001F}]+|[\s\p{Z}\x{0085}\x{001C}-\x{001F}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_callsign(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def speed_kmh(velocity: str | Column) -> Column:
    """m/s to km/h with one decimal, halves away from zero; null stays null."""
    return F.round(col_of(velocity) * F.lit(3.6), 1)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def infer_on_ground(
    flag: str | Column, velocity: str | Column, altitude: str | Column
) -> Column:
    """Fill a missing ground flag: grounded when slower than 1 m/s and not above 0 m."""
    v = F.coalesce(col_of(velocity), F.lit(0.0))
    a = F.coalesce(col_of(altitude), F.lit(0.0))
    return F.coalesce(col_of(flag), (v < F.lit(1.0)) & (a <= F.lit(0.0)))


def in_box(lat: str | Column, lon: str | Column, box: Box) -> Column:
    lat, lon = col_of(lat), col_of(lon)
    return lat.between(F.lit(box.lat_min), F.lit(box.lat_max)) & lon.between(
        F.lit(box.lon_min), F.lit(box.lon_max)
    )


def classify_region(
    lat: str | Column,
    lon: str | Column,
    boxes: Iterable[Box] = REGION_BOXES,
    fallback: str = FALLBACK_REGION,
) -> Column:
    """Label of the first box containing the point; NaN and null fall through."""
    expr = None
    for box in boxes:
        cond = in_box(lat, lon, box)
        expr = F.when(cond, F.lit(box.label)) if expr is None else expr.when(cond, F.lit(box.label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def observation_count() -> Column:
    """Rows in the group."""
    return F.count(F.lit(1))


def distinct_aircraft(address: str | Column = "icao24") -> Column:
    """Exact number of distinct non-null addresses in the group."""
    return F.count_distinct(col_of(address))


def flight_status_counts(flag: str | Column = "on_ground") -> list[Column]:
    """(airborne, grounded): rows flagged false and true; 0 when none."""
    f = col_of(flag)
    return [F.count_if(~f).alias("airborne"), F.count_if(f).alias("grounded")]


def exact_mean(c: str | Column, units_per_whole: int, steps_per_whole: int) -> Column:
    """Exact mean of ``c`` rounded to steps of ``1 / steps_per_whole``.

    Every value is first rounded to a whole number of units (``1 / units_per_whole``)
    and the units are summed as integers, so the result does not depend on
    summation order. The quotient, in output steps, is rounded half away from
    zero; -0.0 becomes 0.0; a group without values gives null.
    """
    units = whole_units(c, units_per_whole)
    return mean_of_units(F.sum(units), F.count(units), units_per_whole, steps_per_whole)


def whole_units(c: str | Column, units_per_whole: int) -> Column:
    """The value as a whole number of units (``1 / units_per_whole``); null if it has none."""
    return F.round(col_of(c) * F.lit(units_per_whole)).try_cast("bigint")


def mean_of_units(total: Column, count: Column, units_per_whole: int, steps_per_whole: int) -> Column:
    """The mean in steps of ``1 / steps_per_whole`` from a sum of whole units; see :func:`exact_mean`."""
    steps = F.try_divide(total, count * F.lit(units_per_whole // steps_per_whole))
    return F.round(steps) / F.lit(float(steps_per_whole)) + F.lit(0.0)


def airborne_mean_altitude(altitude: str | Column = "altitude_m", flag: str | Column = "on_ground") -> Column:
    """Whole-metre mean altitude of airborne rows, summed in centimetres."""
    return exact_mean(F.when(~col_of(flag), col_of(altitude)), 100, 1)


def airborne_mean_speed(speed: str | Column = "speed_kmh", flag: str | Column = "on_ground") -> Column:
    """Mean speed of airborne rows with one decimal, summed in 0.1 km/h units."""
    return exact_mean(F.when(~col_of(flag), col_of(speed)), 10, 10)


def short_label(c: str | Column, default: str, length: int) -> Column:
    """Display label: ``default`` when null, cut to its first ``length`` characters."""
    return F.substring(F.coalesce(col_of(c), F.lit(default)), 1, length)


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """SQL-style rounding of a display value: halves away from zero."""
    return F.round(col_of(c), digits)


def day_of_week(d: str | Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(col_of(d)) - F.lit(1)


def utc_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col_of(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour (0-23) of an instant, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def hour_index(date: str | Column = "ingest_date", hour: str | Column = "hour") -> Column:
    """Hours since 1970-01-01 00:00 UTC for a (date, hour) pair."""
    return F.unix_date(col_of(date)).cast("bigint") * F.lit(24) + col_of(hour).cast("bigint")


def epoch_to_iso(epoch: str | Column) -> Column:
    """UTC ISO-8601 text ending in +00:00, or '?' for a null or zero epoch.

    Built from the epoch's UTC day and second of day, so the text does not
    depend on the session time zone.
    """
    e = col_of(epoch).cast("bigint")
    day = F.date_from_unix_date(F.floor(e / F.lit(86400)).cast("int"))
    sec = F.pmod(e, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(sec / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sec, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sec, F.lit(60))),
        F.lit("+00:00"),
    )
    return F.when(e.isNull() | (e == F.lit(0)), F.lit("?")).otherwise(text)


def whole_number(d: str | Column) -> Column:
    """A double that is a whole number as bigint; fractions, NaN and infinities give null."""
    d = col_of(d)
    ok = ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.when(ok, d.try_cast("bigint"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_KM``; null if a coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.when(a.isNotNull(), F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
