"""Traffic analytics over silver: per-aircraft activity, rollups, matrices,
rankings and rolling windows.

All of them aggregate first and window or join only the aggregated rows,
whose size is bounded by the time span and the number of regions, countries
or aircraft rather than by the number of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.columns import day_of_week, hour_index, utc_date
from flightlake.operators.silver import filter_airborne
from flightlake.schemas import FALLBACK_REGION


def _not_nan(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def exact_avg_tenths(c: str):
    """Mean of a one-decimal column, summed exactly in tenths and divided once."""
    units = F.round(F.col(c) * F.lit(10)).try_cast("bigint")
    return F.try_divide(F.sum(units), F.count(units) * F.lit(10))


def aircraft_daily_activity(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("icao24").isNotNull())
        .groupBy("icao24", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(~F.col("on_ground")).alias("airborne"),
            F.min("time_position").alias("first_position"),
            F.max("time_position").alias("last_position"),
            F.array_sort(F.collect_set("region")).alias("regions"),
            F.max(_not_nan("altitude_m")).alias("max_altitude_m"),
        )
    )


def aircraft_first_seen(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("icao24").isNotNull())
        .groupBy("icao24")
        .agg(
            F.min("ingestion_ts").alias("first_seen"),
            F.max("ingestion_ts").alias("last_seen"),
            F.count_distinct("ingest_date").alias("days_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
        .select(
            "icao24",
            "first_seen",
            "last_seen",
            utc_date("first_seen").alias("first_date"),
            utc_date("last_seen").alias("last_date"),
            "days_seen",
            "observations",
        )
    )


def _flying_with_altitude(silver: DataFrame) -> DataFrame:
    alt = F.col("altitude_m")
    return filter_airborne(silver).where(alt.isNotNull() & ~F.isnan(alt))


def altitude_band_profile(silver: DataFrame, band_m: int = 1000) -> DataFrame:
    band = (F.floor(F.col("altitude_m") / F.lit(band_m)) * F.lit(band_m)).cast("int")
    return (
        _flying_with_altitude(silver)
        .groupBy("region", band.alias("band_m"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("icao24").alias("distinct_aircraft"),
            exact_avg_tenths("speed_kmh").alias("avg_speed_kmh"),
        )
    )


def hourly_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("region", "ingest_date", "hour").agg(F.count(F.lit(1)).alias("observations"))


def busiest_hours_per_region(silver: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("region").orderBy(
        F.desc("observations"), F.asc("ingest_date"), F.asc("hour")
    )
    return (
        hourly_counts(silver)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "rank", "ingest_date", "hour", "observations")
    )


def callsign_changes(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("icao24").isNotNull())
        .groupBy("icao24", "ingest_date")
        .agg(
            F.array_sort(F.collect_set("callsign")).alias("callsigns"),
            F.count(F.lit(1)).alias("observations"),
        )
        .withColumn("n_callsigns", F.size("callsigns").cast("bigint"))
        .where(F.col("n_callsigns") >= 2)
        .select("icao24", "ingest_date", "callsigns", "n_callsigns", "observations")
    )


# Output column for each region label of the matrix.
MATRIX_COLUMNS = (
    ("Norte", "norte"),
    ("Nordeste", "nordeste"),
    ("Centro-Oeste", "centro_oeste"),
    ("Sudeste", "sudeste"),
    ("Sul", "sul"),
    (FALLBACK_REGION, "fora_indefinido"),
)


def country_region_matrix(silver: DataFrame) -> DataFrame:
    """Observations per country spread over the region labels, with a row total.

    Conditional counts in one aggregation rather than ``pivot``: the columns
    are known, so no extra pass is needed to discover them.
    """
    return silver.groupBy("origin_country").agg(
        *[F.count_if(F.col("region") == F.lit(label)).alias(name) for label, name in MATRIX_COLUMNS],
        F.count(F.lit(1)).alias("total"),
    )


def country_share_by_region(silver: DataFrame) -> DataFrame:
    """Each country's share of the distinct aircraft per date and region.

    Both levels (date, region, country) and (date, region) come from one
    grouping-sets aggregation, so silver is read once. The region total reaches
    its countries through a window over the aggregated rows of each
    (date, region): one row per country plus the total.
    """
    levels = silver.groupingSets(
        [["ingest_date", "region", "origin_country"], ["ingest_date", "region"]],
        "ingest_date",
        "region",
        "origin_country",
    ).agg(F.count_distinct("icao24").alias("aircraft"), F.grouping("origin_country").alias("_all_countries"))
    total = F.max(F.when(F.col("_all_countries") == 1, F.col("aircraft"))).over(
        Window.partitionBy("ingest_date", "region")
    )
    return levels.withColumn("region_aircraft", total).where(F.col("_all_countries") == 0).select(
        "ingest_date",
        "region",
        "origin_country",
        "aircraft",
        "region_aircraft",
        F.try_divide(F.col("aircraft"), F.col("region_aircraft")).alias("share"),
    )


def grid_density(silver: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        silver.where(~F.isnan(lat) & ~F.isnan(lon))
        .groupBy(
            "ingest_date",
            F.floor(lat / F.lit(cell_deg)).cast("int").alias("cell_lat"),
            F.floor(lon / F.lit(cell_deg)).cast("int").alias("cell_lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("icao24").alias("distinct_aircraft"),
            F.count_if(~F.col("on_ground")).alias("airborne"),
        )
    )


def region_day_over_day(silver: DataFrame) -> DataFrame:
    daily = silver.groupBy("region", "ingest_date").agg(F.count(F.lit(1)).alias("observations"))
    before = Window.partitionBy("region").orderBy("ingest_date")
    is_next_day = F.lag("ingest_date").over(before) == F.date_sub("ingest_date", 1)
    compared = daily.withColumn("previous_observations", F.when(is_next_day, F.lag("observations").over(before)))
    change = F.col("observations") - F.col("previous_observations")
    return compared.select(
        "region",
        "ingest_date",
        "observations",
        "previous_observations",
        change.alias("change"),
        (F.try_divide(change, F.col("previous_observations")) * F.lit(100)).alias("change_pct"),
    )


def rolling_24h_region_traffic(silver: DataFrame, hours: int = 24) -> DataFrame:
    """Hourly and trailing-window observations and distinct aircraft per region.

    One pass: silver is aggregated to (region, hour, aircraft) counts. The
    trailing distinct count avoids copying each aircraft into every window it
    touches: consecutive sightings of a (region, aircraft) extend one coverage
    interval, so each sighting contributes +1 where its new coverage starts and
    -1 where it ends. Every aggregate row emits those two changes and its
    hour's observations; summed per (region, hour), a running sum of the
    changes is the distinct count and a range sum of the observations is the
    trailing total. Windows run over per-hour rows, bounded by the time span.
    """
    base = silver.groupBy("region", hour_index().alias("h"), "icao24").agg(F.count(F.lit(1)).alias("n"))
    counted = F.col("icao24").isNotNull().cast("int")
    prev = F.lag("h").over(Window.partitionBy("region", "icao24").orderBy("h"))
    start = F.greatest(F.col("h"), F.coalesce(prev + F.lit(hours), F.col("h")))

    def event(h, delta, n):
        return F.struct(h.alias("h"), delta.alias("delta"), n.alias("n"))

    events = base.withColumn("_start", start).select(
        "region",
        F.explode(
            F.array(
                event(F.col("_start"), counted, F.lit(0).cast("bigint")),
                event(F.col("h") + F.lit(hours), -counted, F.lit(0).cast("bigint")),
                event(F.col("h"), F.lit(0), F.col("n")),
            )
        ).alias("e"),
    ).select("region", "e.*")
    per_hour = events.groupBy("region", "h").agg(F.sum("delta").alias("delta"), F.sum("n").alias("observations"))
    ordered = Window.partitionBy("region").orderBy("h")
    return (
        per_hour.select(
            "region",
            "h",
            "observations",
            F.sum("observations").over(ordered.rangeBetween(-(hours - 1), 0)).alias("observations_24h"),
            F.sum("delta").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("distinct_aircraft_24h"),
        )
        .where(F.col("observations") > 0)
        .select(
            "region",
            F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int")).alias("ingest_date"),
            F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour"),
            "observations",
            "observations_24h",
            "distinct_aircraft_24h",
        )
    )


def traffic_rollup(silver: DataFrame) -> DataFrame:
    """Date-and-region, date and overall levels in one rollup; each level counts distinct afresh."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("date_region"))
        .when(F.grouping_id() == 1, F.lit("date"))
        .otherwise(F.lit("all"))
    )
    return (
        silver.rollup("ingest_date", "region")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("icao24").alias("distinct_aircraft"),
            level.alias("level"),
        )
        .select("level", "ingest_date", "region", "observations", "distinct_aircraft")
    )


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Observations per weekday and hour, averaged over the dates of that weekday.

    One grouping-sets aggregation gives both the (weekday, hour) counts and the
    distinct dates per weekday (whatever their hours); a window over the
    aggregated rows of each weekday hands the date count to its hours.
    """
    dow = day_of_week("ingest_date").cast("int").alias("day_of_week")
    levels = (
        silver.select(dow, "hour", "ingest_date")
        .groupingSets([["day_of_week", "hour"], ["day_of_week"]], "day_of_week", "hour")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("ingest_date").alias("_dates"),
            F.grouping("hour").alias("_all_hours"),
        )
    )
    dates = F.max(F.when(F.col("_all_hours") == 1, F.col("_dates"))).over(Window.partitionBy("day_of_week"))
    return (
        levels.withColumn("dates", dates)
        .where(F.col("_all_hours") == 0)
        .select(
            "day_of_week",
            "hour",
            "dates",
            "observations",
            (F.col("observations") / F.col("dates")).alias("avg_observations"),
        )
    )


def vertical_phase_counts(silver: DataFrame, threshold: float = 1.0) -> DataFrame:
    v = F.col("vertical_rate_ms")
    known = v.isNotNull() & ~F.isnan(v)
    return (
        filter_airborne(silver)
        .groupBy("ingest_date", "hour", "region")
        .agg(
            F.count_if(known & (v > F.lit(threshold))).alias("climbing"),
            F.count_if(known & (v < F.lit(-threshold))).alias("descending"),
            F.count_if(known & v.between(F.lit(-threshold), F.lit(threshold))).alias("level"),
            F.count_if(~known).alias("unknown"),
        )
    )


def approx_hourly_distinct_aircraft(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts: fixed-size sketches merge map-side, no per-key sets."""
    return silver.groupBy("ingest_date", "hour", "region").agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("icao24", rsd).alias("approx_distinct_aircraft"),
    )


def approx_altitude_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per region; rank error at most n / accuracy."""
    q = F.percentile_approx("altitude_m", [0.5, 0.9, 0.99], accuracy)
    return (
        _flying_with_altitude(silver)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "region",
            "n",
            F.col("q")[0].alias("p50_m"),
            F.col("q")[1].alias("p90_m"),
            F.col("q")[2].alias("p99_m"),
        )
    )


def sampled_region_share(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of rows, scaled back up by 1 / fraction."""
    return (
        silver.select("region")
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("sampled"))
        .withColumn("estimated_observations", F.col("sampled") / F.lit(fraction))
    )


# Reference SQL: per-aircraft daily activity.
AIRCRAFT_DAILY_ACTIVITY_SQL = """
SELECT icao24, ingest_date, count(*) AS observations,
       count(*) FILTER (WHERE NOT on_ground) AS airborne,
       min(time_position) AS first_position, max(time_position) AS last_position,
       list_sort(list(DISTINCT region)) AS regions,
       max(altitude_m) FILTER (WHERE NOT isnan(altitude_m)) AS max_altitude_m
FROM silver_states WHERE icao24 IS NOT NULL
GROUP BY icao24, ingest_date
"""

# Reference SQL: aircraft register with first and last collection.
AIRCRAFT_FIRST_SEEN_SQL = """
SELECT icao24, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen,
       CAST(timezone('UTC', min(ingestion_ts)) AS DATE) AS first_date,
       CAST(timezone('UTC', max(ingestion_ts)) AS DATE) AS last_date,
       count(DISTINCT ingest_date) AS days_seen, count(*) AS observations
FROM silver_states WHERE icao24 IS NOT NULL
GROUP BY icao24
"""

# Reference SQL: airborne traffic per region and 1000 m band.
ALTITUDE_BAND_PROFILE_SQL = """
SELECT region, CAST(floor(altitude_m / 1000) * 1000 AS INTEGER) AS band_m,
       count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft,
       sum(CAST(round(speed_kmh * 10) AS BIGINT)) / (count(speed_kmh) * 10) AS avg_speed_kmh
FROM silver_states
WHERE NOT on_ground AND altitude_m IS NOT NULL AND NOT isnan(altitude_m)
GROUP BY ALL
"""

# Reference SQL: the three busiest collection hours per region.
BUSIEST_HOURS_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, ingest_date, hour, observations FROM (
  SELECT region, ingest_date, hour, observations,
         row_number() OVER (PARTITION BY region ORDER BY observations DESC, ingest_date, hour) AS rank
  FROM (SELECT region, ingest_date, hour, count(*) AS observations FROM silver_states GROUP BY ALL))
WHERE rank <= 3
"""

# Reference SQL: aircraft with several callsigns on one date.
CALLSIGN_CHANGES_SQL = """
SELECT icao24, ingest_date, list_sort(list(DISTINCT callsign) FILTER (WHERE callsign IS NOT NULL)) AS callsigns,
       count(DISTINCT callsign) AS n_callsigns, count(*) AS observations
FROM silver_states WHERE icao24 IS NOT NULL
GROUP BY icao24, ingest_date
HAVING count(DISTINCT callsign) >= 2
"""

# Reference SQL: country by region matrix.
COUNTRY_REGION_MATRIX_SQL = """
SELECT origin_country,
       count(*) FILTER (WHERE region = 'Norte') AS norte,
       count(*) FILTER (WHERE region = 'Nordeste') AS nordeste,
       count(*) FILTER (WHERE region = 'Centro-Oeste') AS centro_oeste,
       count(*) FILTER (WHERE region = 'Sudeste') AS sudeste,
       count(*) FILTER (WHERE region = 'Sul') AS sul,
       count(*) FILTER (WHERE region = 'Fora/Indefinido') AS fora_indefinido,
       count(*) AS total
FROM silver_states GROUP BY origin_country
"""

# Reference SQL: each country's share of a region's distinct aircraft per date.
COUNTRY_SHARE_BY_REGION_SQL = """
WITH c AS (SELECT ingest_date, region, origin_country, count(DISTINCT icao24) AS aircraft
           FROM silver_states GROUP BY ALL),
     r AS (SELECT ingest_date, region, count(DISTINCT icao24) AS region_aircraft
           FROM silver_states GROUP BY ALL)
SELECT c.ingest_date, c.region, c.origin_country, c.aircraft, r.region_aircraft,
       CASE WHEN r.region_aircraft = 0 THEN NULL ELSE c.aircraft / r.region_aircraft END AS share
FROM c JOIN r USING (ingest_date, region)
"""

# Reference SQL: one-degree grid density per date.
GRID_DENSITY_SQL = """
SELECT ingest_date, CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft,
       count(*) FILTER (WHERE NOT on_ground) AS airborne
FROM silver_states WHERE NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY ALL
"""

# Reference SQL: daily observations per region against the previous calendar day.
REGION_DAY_OVER_DAY_SQL = """
WITH d AS (SELECT region, ingest_date, count(*) AS observations FROM silver_states GROUP BY ALL)
SELECT d.region, d.ingest_date, d.observations, p.observations AS previous_observations,
       d.observations - p.observations AS change,
       (d.observations - p.observations) / p.observations * 100 AS change_pct
FROM d LEFT JOIN d p ON p.region = d.region AND p.ingest_date + 1 = d.ingest_date
"""

# Reference SQL: trailing 24-hour observations and distinct aircraft per region and hour.
ROLLING_24H_REGION_TRAFFIC_SQL = """
WITH s AS (SELECT region, ingest_date, hour, icao24,
                  (ingest_date - DATE '1970-01-01') * 24 + hour AS h FROM silver_states),
     o AS (SELECT region, ingest_date, hour, h, count(*) AS observations FROM s GROUP BY ALL)
SELECT o.region, o.ingest_date, o.hour, o.observations,
       (SELECT count(*) FROM s WHERE s.region = o.region AND s.h BETWEEN o.h - 23 AND o.h) AS observations_24h,
       (SELECT count(DISTINCT icao24) FROM s WHERE s.region = o.region AND s.h BETWEEN o.h - 23 AND o.h)
         AS distinct_aircraft_24h
FROM o
"""

# Reference SQL: date-and-region, date and overall totals.
TRAFFIC_ROLLUP_SQL = """
SELECT CASE grouping(ingest_date, region) WHEN 0 THEN 'date_region' WHEN 1 THEN 'date' ELSE 'all' END AS level,
       ingest_date, region, count(*) AS observations, count(DISTINCT icao24) AS distinct_aircraft
FROM silver_states
GROUP BY ROLLUP (ingest_date, region)
"""

# Reference SQL: weekday and hour profile.
WEEKDAY_HOUR_PROFILE_SQL = """
WITH o AS (SELECT CAST(dayofweek(ingest_date) AS INTEGER) AS day_of_week, hour, count(*) AS observations
           FROM silver_states GROUP BY ALL),
     d AS (SELECT CAST(dayofweek(ingest_date) AS INTEGER) AS day_of_week, count(DISTINCT ingest_date) AS dates
           FROM silver_states GROUP BY ALL)
SELECT o.day_of_week, o.hour, d.dates, o.observations, o.observations / d.dates AS avg_observations
FROM o JOIN d USING (day_of_week)
"""

# Reference SQL: vertical movement phases of airborne rows.
VERTICAL_PHASE_COUNTS_SQL = """
SELECT ingest_date, hour, region,
       count(*) FILTER (WHERE NOT isnan(vertical_rate_ms) AND vertical_rate_ms > 1.0) AS climbing,
       count(*) FILTER (WHERE NOT isnan(vertical_rate_ms) AND vertical_rate_ms < -1.0) AS descending,
       count(*) FILTER (WHERE NOT isnan(vertical_rate_ms) AND vertical_rate_ms BETWEEN -1.0 AND 1.0) AS level,
       count(*) FILTER (WHERE vertical_rate_ms IS NULL OR isnan(vertical_rate_ms)) AS unknown
FROM silver_states WHERE NOT on_ground
GROUP BY ALL
"""
