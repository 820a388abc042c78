"""Silver to gold: three facts and two dimensions of the report's star schema,
and the joins and slicers that relate them.

Facts are plain hash aggregations with one exact distinct count each, so Spark
plans a partial aggregate on every map task before the shuffle; a region or
hour holding a large share of rows is combined locally first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.columns import (
    airborne_mean_altitude,
    airborne_mean_speed,
    day_of_week,
    distinct_aircraft,
    flight_status_counts,
    observation_count,
)
from flightlake.workspace import checkpoint_root

HOURLY_GRAIN = ("ingest_date", "hour", "region")
COUNTRY_GRAIN = ("origin_country", "ingest_date", "region")


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Observations, aircraft, flight status and airborne means per date, hour and region."""
    return silver.groupBy(*HOURLY_GRAIN).agg(
        observation_count().alias("observations"),
        distinct_aircraft().alias("distinct_aircraft"),
        *flight_status_counts(),
        airborne_mean_altitude().alias("avg_altitude_m"),
        airborne_mean_speed().alias("avg_speed_kmh"),
    )


def region_density(silver: DataFrame) -> DataFrame:
    """Observations, aircraft and mean flight altitude per region and hour (not per area)."""
    return hourly_traffic(silver).select(
        "region", "ingest_date", "hour", "observations", "distinct_aircraft", "avg_altitude_m"
    )


def country_ranking(silver: DataFrame) -> DataFrame:
    """Observations and aircraft per country of registration, date and region."""
    return silver.groupBy(*COUNTRY_GRAIN).agg(
        observation_count().alias("observations"),
        distinct_aircraft().alias("distinct_aircraft"),
    )


def aircraft_summaries(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and a sketch of the aircraft of each date, hour and region.

    The sketches can be united over any cells, in which an aircraft then counts once; ``lg_k`` is the logarithm of their size.
    A sketch of few aircraft takes little space, and one of many at most about ``2 ** (lg_k - 1)`` bytes.
    """
    return silver.groupBy(*HOURLY_GRAIN).agg(
        observation_count().alias("observations"), F.hll_sketch_agg("icao24", F.lit(lg_k)).alias("aircraft")
    )


def period_aircraft(summaries: DataFrame) -> DataFrame:
    """Observations and estimated distinct aircraft per day, week and month, by region and over all (region null).

    Read from :func:`aircraft_summaries` alone. Days are united first, so that weeks and months read few sketches.
    """

    def unite(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum("observations").alias("observations"), F.hll_union_agg("aircraft").alias("aircraft"))

    regions = F.explode(F.array(F.col("region"), F.lit(None)))
    starts = [("day", F.col("ingest_date")), *((p, F.trunc("ingest_date", p)) for p in ("week", "month"))]
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts)))
    days = unite(summaries, "ingest_date", "region").select("ingest_date", regions.alias("region"), "observations", "aircraft")
    united = unite(days.select("*", periods), "period", "period_start", "region")
    return united.withColumn("approx_aircraft", F.hll_sketch_estimate("aircraft")).drop("aircraft")


def dim_date(silver: DataFrame) -> DataFrame:
    """Each observed date with its weekday (0 Sunday); no calendar gaps filled."""
    return (
        silver.select("ingest_date")
        .distinct()
        .select(
            "ingest_date",
            F.col("ingest_date").alias("calendar_date"),
            day_of_week("ingest_date").cast("int").alias("day_of_week"),
        )
    )


def dim_region(silver: DataFrame) -> DataFrame:
    return silver.select("region").distinct()


# Order in which each gold table is presented: (column, descending); nulls last,
# remaining grain columns as ties.
MART_ORDER = {
    "hourly_traffic": [("ingest_date", False), ("hour", False), ("region", False)],
    "region_density": [("ingest_date", False), ("hour", False), ("observations", True), ("region", False)],
    "country_ranking": [
        ("ingest_date", False),
        ("distinct_aircraft", True),
        ("origin_country", False),
        ("region", False),
    ],
    "dim_date": [("ingest_date", False)],
    "dim_region": [("region", False)],
}


def _mart_keys(table: str) -> list:
    return [F.desc_nulls_last(c) if d else F.asc_nulls_last(c) for c, d in MART_ORDER[table]]


def sort_mart(table: str, df: DataFrame) -> DataFrame:
    """A gold table in its presentation order."""
    return df.orderBy(*_mart_keys(table))


def sort_within(table: str, df: DataFrame) -> DataFrame:
    """Each partition of a gold table in its presentation order."""
    return df.sortWithinPartitions(*_mart_keys(table))


def star_join(fact: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Any fact with the attributes of its date and region dimensions (many-to-one).

    Both dimensions hold one row per date or region label seen; adaptive
    execution measures them at run time and broadcasts them, keeping a
    sort-merge join if one were ever large. Every fact key is in its
    dimension, so the row count is unchanged.
    """
    return fact.join(dates, "ingest_date", "inner").join(regions, "region", "inner")


def star_join_traffic(silver: DataFrame) -> DataFrame:
    """Hourly facts with their date attributes from the date dimension.

    The facts, a few rows per collected hour, are stored once; both dimensions
    are derived from their keys, so silver is scanned once.
    """
    checkpoint_root(silver.sparkSession)
    facts = hourly_traffic(silver).checkpoint()
    return star_join(facts, dim_date(facts), dim_region(facts)).select(
        *HOURLY_GRAIN,
        "observations",
        "distinct_aircraft",
        "airborne",
        "grounded",
        "avg_altitude_m",
        "avg_speed_kmh",
        "calendar_date",
        "day_of_week",
    )


def slice_fact(
    fact: DataFrame,
    dates: DataFrame,
    regions_dim: DataFrame,
    days: Iterable[int] = (0, 6),
    regions: Iterable[str] = ("Sudeste", "Sul"),
) -> DataFrame:
    """Keep the rows of any fact whose date and region pass a dimension filter.

    The filter is applied to the dimensions and reaches the fact through
    semi-joins, as a report slicer relates them; the dimensions are one row per
    date or region, so adaptive execution broadcasts them.
    """
    d = dates.where(F.col("day_of_week").isin(list(days))).select("ingest_date")
    r = regions_dim.where(F.col("region").isin(list(regions))).select("region")
    return fact.join(d, "ingest_date", "left_semi").join(r, "region", "left_semi")


def slice_facts(
    silver: DataFrame,
    days: Iterable[int] = (0, 6),
    regions: Iterable[str] = ("Sudeste", "Sul"),
) -> DataFrame:
    """One slicer (weekdays and regions) applied to all three facts, stacked.

    The slicer filters silver before aggregating, which is exact because both
    filter columns are grain columns of every fact; the region predicate is
    pushed into the Parquet scan. The hourly and density facts share one
    aggregation.
    """
    days, regions = list(days), list(regions)
    sliced = silver.where(F.col("region").isin(regions) & day_of_week("ingest_date").isin(days))
    hourly = hourly_traffic(sliced)

    def as_fact(df: DataFrame, name: str, hour, country) -> DataFrame:
        return df.select(
            F.lit(name).alias("fact"),
            "ingest_date",
            hour.cast("int").alias("hour"),
            "region",
            country.cast("string").alias("origin_country"),
            "observations",
            "distinct_aircraft",
        )

    return (
        as_fact(hourly, "hourly_traffic", F.col("hour"), F.lit(None))
        .unionByName(as_fact(hourly, "region_density", F.col("hour"), F.lit(None)))
        .unionByName(as_fact(country_ranking(sliced), "country_ranking", F.lit(None), F.col("origin_country")))
    )


# Reference SQL: hourly traffic facts with exact integer-unit means.
HOURLY_TRAFFIC_SQL = """
SELECT ingest_date, hour, region,
       count(*) AS observations,
       count(DISTINCT icao24) AS distinct_aircraft,
       count(*) FILTER (WHERE NOT on_ground) AS airborne,
       count(*) FILTER (WHERE on_ground) AS grounded,
       round(sum(CAST(round(altitude_m * 100) AS BIGINT)) FILTER (WHERE NOT on_ground)
             / (100 * count(altitude_m) FILTER (WHERE NOT on_ground))) + 0.0 AS avg_altitude_m,
       round(sum(CAST(round(speed_kmh * 10) AS BIGINT)) FILTER (WHERE NOT on_ground)
             / count(speed_kmh) FILTER (WHERE NOT on_ground)) / 10 + 0.0 AS avg_speed_kmh
FROM silver_states
GROUP BY ingest_date, hour, region
"""

# Reference SQL: density facts per region and hour.
REGION_DENSITY_SQL = """
SELECT region, ingest_date, hour,
       count(*) AS observations,
       count(DISTINCT icao24) AS distinct_aircraft,
       round(sum(CAST(round(altitude_m * 100) AS BIGINT)) FILTER (WHERE NOT on_ground)
             / (100 * count(altitude_m) FILTER (WHERE NOT on_ground))) + 0.0 AS avg_altitude_m
FROM silver_states
GROUP BY region, ingest_date, hour
"""

# Reference SQL: country facts per country, date and region.
COUNTRY_RANKING_SQL = """
SELECT origin_country, ingest_date, region,
       count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft
FROM silver_states
GROUP BY origin_country, ingest_date, region
"""

# Reference SQL: date dimension, Sunday = 0.
DIM_DATE_SQL = """
SELECT DISTINCT ingest_date, ingest_date AS calendar_date,
       CAST(dayofweek(ingest_date) AS INTEGER) AS day_of_week
FROM silver_states
"""

# Reference SQL: region dimension.
DIM_REGION_SQL = "SELECT DISTINCT region FROM silver_states"

# Reference SQL: hourly facts joined with the date dimension.
STAR_JOIN_TRAFFIC_SQL = f"""
WITH f AS ({HOURLY_TRAFFIC_SQL}), d AS ({DIM_DATE_SQL})
SELECT f.*, d.calendar_date, d.day_of_week FROM f JOIN d USING (ingest_date)
"""

# Reference SQL: the three facts under a weekend and Sudeste/Sul slicer.
SLICE_FACTS_SQL = f"""
WITH h AS ({HOURLY_TRAFFIC_SQL}), d AS ({REGION_DENSITY_SQL}), c AS ({COUNTRY_RANKING_SQL})
SELECT 'hourly_traffic' AS fact, ingest_date, hour, region, CAST(NULL AS VARCHAR) AS origin_country,
       observations, distinct_aircraft FROM h
WHERE dayofweek(ingest_date) IN (0, 6) AND region IN ('Sudeste', 'Sul')
UNION ALL
SELECT 'region_density', ingest_date, hour, region, NULL, observations, distinct_aircraft FROM d
WHERE dayofweek(ingest_date) IN (0, 6) AND region IN ('Sudeste', 'Sul')
UNION ALL
SELECT 'country_ranking', ingest_date, CAST(NULL AS INTEGER), region, origin_country, observations,
       distinct_aircraft FROM c
WHERE dayofweek(ingest_date) IN (0, 6) AND region IN ('Sudeste', 'Sul')
"""
