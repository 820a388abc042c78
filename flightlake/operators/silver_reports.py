"""Reports over gold facts: totals, the newest rows and the top countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.gold import country_ranking, hourly_traffic


def totals_by_region(hourly: DataFrame) -> DataFrame:
    """All-time observations per region of an hourly traffic table, and the sum of its distinct aircraft."""
    return (
        hourly.groupBy("region")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("distinct_aircraft").alias("aircraft_sum"),
        )
        .orderBy(F.desc_nulls_last("observations"), F.asc_nulls_last("region"))
    )


def region_totals(silver: DataFrame) -> DataFrame:
    """All-time observations per region and the sum of its per-hour distinct aircraft."""
    return totals_by_region(hourly_traffic(silver))


def newest_rows(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of an hourly traffic table, newest first, without the region column."""
    return (
        hourly.orderBy(F.desc_nulls_last("ingest_date"), F.desc_nulls_last("hour"), F.asc_nulls_last("region"))
        .limit(n)
        .drop("region")
    )


def latest_traffic(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest hourly rows, newest first, without the region column.

    They lie in the ``n`` newest collected hours, so only the dates of those hours are aggregated.
    """
    newest = silver.select("ingest_date", "hour").distinct().orderBy(
        F.desc_nulls_last("ingest_date"), F.desc_nulls_last("hour")
    )
    dates = {row.ingest_date for row in newest.limit(n).collect()}
    recent = silver if None in dates else silver.where(F.col("ingest_date").isin(list(dates)))
    return newest_rows(hourly_traffic(recent), n)


def totals_by_country(ranking: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries of a country ranking table by observations, with its distinct aircraft summed."""
    return (
        ranking.groupBy("origin_country")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("distinct_aircraft").alias("aircraft_sum"),
        )
        .orderBy(F.desc_nulls_last("observations"), F.asc_nulls_last("origin_country"))
        .limit(n)
    )


def top_countries(silver: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries by observations, with per-date-and-region aircraft summed."""
    return totals_by_country(country_ranking(silver), n)


# Reference SQL: region totals with per-hour distinct counts summed.
REGION_TOTALS_SQL = """
SELECT region, CAST(sum(observations) AS BIGINT) AS observations,
       CAST(sum(distinct_aircraft) AS BIGINT) AS aircraft_sum
FROM (SELECT region, ingest_date, hour, count(*) AS observations,
             count(DISTINCT icao24) AS distinct_aircraft
      FROM silver_states GROUP BY ALL)
GROUP BY region
ORDER BY observations DESC, region
"""

# Reference SQL: top ten countries by silver observations.
TOP_COUNTRIES_SQL = """
SELECT origin_country, CAST(sum(observations) AS BIGINT) AS observations,
       CAST(sum(distinct_aircraft) AS BIGINT) AS aircraft_sum
FROM (SELECT origin_country, ingest_date, region, count(*) AS observations,
             count(DISTINCT icao24) AS distinct_aircraft
      FROM silver_states GROUP BY ALL)
GROUP BY origin_country
ORDER BY observations DESC, origin_country ASC NULLS LAST
LIMIT 10
"""

# Reference SQL: the ten newest hourly rows without their region.
LATEST_TRAFFIC_SQL = """
SELECT ingest_date, hour, observations, distinct_aircraft, airborne, grounded,
       avg_altitude_m, avg_speed_kmh
FROM (SELECT ingest_date, hour, region,
             count(*) AS observations,
             count(DISTINCT icao24) AS distinct_aircraft,
             count(*) FILTER (WHERE NOT on_ground) AS airborne,
             count(*) FILTER (WHERE on_ground) AS grounded,
             round(sum(CAST(round(altitude_m * 100) AS BIGINT)) FILTER (WHERE NOT on_ground)
                   / (100 * count(altitude_m) FILTER (WHERE NOT on_ground))) + 0.0 AS avg_altitude_m,
             round(sum(CAST(round(speed_kmh * 10) AS BIGINT)) FILTER (WHERE NOT on_ground)
                   / count(speed_kmh) FILTER (WHERE NOT on_ground)) / 10 + 0.0 AS avg_speed_kmh
      FROM silver_states GROUP BY ingest_date, hour, region)
ORDER BY ingest_date DESC, hour DESC, region ASC
LIMIT 10
"""
