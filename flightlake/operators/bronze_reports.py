"""Reports over raw bronze: partitions, collections, countries, samples,
position age, collection gaps, shared addresses and the dedup audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.columns import in_box, infer_on_ground, round_half_up, utc_date, utc_hour
from flightlake.operators.silver import filter_airborne
from flightlake.schemas import BRONZE_COLUMNS, COLLECTION_BOX, Box


def partition_counts(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("ingest_date", "hour")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.asc_nulls_last("ingest_date"), F.asc_nulls_last("hour"))
    )


def collection_summary(bronze: DataFrame) -> DataFrame:
    """Vectors written and vectors flagged airborne per collection (a null flag is grounded)."""
    return bronze.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count_if(~F.col("on_ground")).alias("airborne"),
    ).select(
        "ingestion_ts",
        utc_date("ingestion_ts").alias("ingest_date"),
        utc_hour("ingestion_ts").alias("hour"),
        "aircraft",
        "airborne",
    )


def top_countries_raw(bronze: DataFrame, n: int = 5) -> DataFrame:
    return (
        bronze.groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc_nulls_last("origin_country"))
        .limit(n)
    )


def airborne_sample(bronze: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows flagged airborne with a callsign, in a total order; planned as a top-k."""
    order = ["ingestion_ts", "icao24", "time_position", "origin_country", "callsign", "baro_altitude", "velocity"]
    return (
        filter_airborne(bronze)
        .where(F.col("callsign").isNotNull())
        .orderBy(*[F.asc_nulls_last(c) for c in order])
        .limit(n)
        .select(
            "icao24",
            "callsign",
            "origin_country",
            round_half_up("baro_altitude", 0).alias("alt_m"),
            round_half_up(F.col("velocity") * F.lit(3.6), 1).alias("speed_kmh"),
        )
    )


def airborne_policy_counts(bronze: DataFrame) -> DataFrame:
    """The four airborne definitions side by side, per collection."""
    flag = F.col("on_ground")
    lat, lon = F.col("latitude"), F.col("longitude")
    silver_flag = infer_on_ground("on_ground", "velocity", "baro_altitude")
    return bronze.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~flag).alias("collector_airborne"),
        F.count_if(lat.isNotNull() & ~F.coalesce(flag, F.lit(False))).alias("profile_airborne"),
        F.count_if(~flag & F.col("callsign").isNotNull()).alias("sample_airborne"),
        F.count_if(lat.isNotNull() & lon.isNotNull() & ~silver_flag).alias("silver_airborne"),
    )


def position_age_report(bronze: DataFrame, stale_after: int = 60) -> DataFrame:
    age = F.col("api_time") - F.col("time_position")
    return bronze.groupBy("ingest_date", "hour").agg(
        F.count(age).alias("with_age"),
        F.count_if(age > F.lit(stale_after)).alias("stale_rows"),
        F.count_if(age < F.lit(0)).alias("negative_age_rows"),
        F.max(age).alias("max_age_s"),
    )


def collection_gaps(bronze: DataFrame) -> DataFrame:
    """UTC hours of the collected span with no collection or with more than one.

    One pass: collections are counted per UTC hour, and the hours without any
    are the gaps between consecutive collected hours, emitted from a lag over
    the per-hour rows (one row per hour of the span, so ordering them all in
    one window is bounded by the span's length, not by the data).
    """
    h = F.floor(F.unix_micros("ingestion_ts") / F.lit(3_600_000_000))
    per_hour = bronze.select(h.alias("h"), "ingestion_ts").groupBy("h").agg(
        F.count_distinct("ingestion_ts").alias("collections")
    )
    per_hour = per_hour.withColumn("_prev", F.lag("h").over(Window.orderBy("h")))
    prev = F.col("_prev")
    missing = F.when(
        prev.isNotNull() & (F.col("h") - prev > 1),
        F.transform(F.sequence(prev + 1, F.col("h") - 1), lambda m: F.struct(m.alias("h"), F.lit(0).cast("bigint").alias("collections"))),
    )
    own = F.when(F.col("collections") != 1, F.array(F.struct(F.col("h").alias("h"), F.col("collections").alias("collections"))))
    rows = per_hour.select(
        F.explode(F.concat(F.coalesce(missing, F.array()), F.coalesce(own, F.array()))).alias("r")
    ).select("r.*")
    return rows.select(
        F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int")).alias("ingest_date"),
        F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour"),
        "collections",
    )


def shared_address_conflicts(bronze: DataFrame) -> DataFrame:
    """Addresses reported more than once in one collection, with what differs between the copies.

    Most (address, collection) pairs hold a single row. Repeated pairs are found
    first with a counting aggregate that only ships keys; the three distinct
    counts (which expand every row three ways) then run on the repeated rows only.
    """
    keyed = bronze.where(F.col("icao24").isNotNull())
    repeated = (
        keyed.groupBy("icao24", "ingestion_ts").agg(F.count(F.lit(1)).alias("vectors")).where(F.col("vectors") > 1)
    )
    rows = keyed.join(repeated.select("icao24", "ingestion_ts"), ["icao24", "ingestion_ts"], "left_semi")
    lat, lon = F.col("latitude"), F.col("longitude")
    return rows.groupBy("icao24", "ingestion_ts").agg(
        F.count(F.lit(1)).alias("vectors"),
        F.count_distinct(F.struct(*BRONZE_COLUMNS)).alias("distinct_vectors"),
        F.count_distinct(F.nullif(F.col("callsign"), F.lit(""))).alias("distinct_callsigns"),
        F.count_distinct(F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat, lon))).alias("distinct_positions"),
    )


def approx_country_heavy_hitters(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Countries with at least ``share`` of all rows, in one pass over bronze.

    Counts are exact: the per-country aggregate is combined map-side, so only
    one row per country and task crosses the shuffle, and the total comes
    from those rows rather than from a second scan.
    """
    counts = bronze.groupBy("origin_country").agg(F.count(F.lit(1)).alias("estimated_rows"))
    # One row per country: the global window over them is small by construction.
    with_total = counts.withColumn("_total", F.sum("estimated_rows").over(Window.partitionBy()))
    return with_total.where(F.col("estimated_rows") >= F.col("_total") * F.lit(share)).drop("_total")


def filter_collection_box(bronze: DataFrame, box: Box = COLLECTION_BOX) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return bronze.where(~F.isnan(lat) & ~F.isnan(lon) & in_box(lat, lon, box))


def dedup_audit(bronze: DataFrame) -> DataFrame:
    """Per bronze partition: rows collected, rows with a position, rows kept by silver.

    A key's kept row is its latest collected positioned copy, so the partition
    it lands in is found with a grouped ``max_by`` over collection time (a hash
    aggregate, combined map-side) instead of the full silver dedup; how ties
    are broken does not change the counts.
    """
    positioned = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    collected = bronze.groupBy("ingest_date", "hour").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(positioned).alias("positioned_rows"),
    )
    slot = F.unix_date("ingest_date").cast("bigint") * F.lit(24) + F.col("hour").cast("bigint")
    kept = (
        bronze.where(positioned)
        .groupBy("icao24", "time_position")
        .agg(F.max_by(slot, F.col("ingestion_ts")).alias("_slot"))
        .groupBy("_slot")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
        .select(
            F.date_from_unix_date(F.floor(F.col("_slot") / 24).cast("int")).alias("ingest_date"),
            F.pmod(F.col("_slot"), F.lit(24)).cast("int").alias("hour"),
            "kept_rows",
        )
    )
    return (
        collected.join(kept, ["ingest_date", "hour"], "left")
        .withColumn("kept_rows", F.coalesce("kept_rows", F.lit(0)))
        .withColumn("superseded_rows", F.col("positioned_rows") - F.col("kept_rows"))
    )


# Reference SQL: rows per bronze partition, oldest first.
PARTITION_COUNTS_SQL = """
SELECT ingest_date, hour, count(*) AS records FROM bronze_states GROUP BY ALL ORDER BY ingest_date, hour
"""

# Reference SQL: vectors and airborne vectors per collection.
COLLECTION_SUMMARY_SQL = """
SELECT ingestion_ts, CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingest_date,
       CAST(hour(timezone('UTC', ingestion_ts)) AS INTEGER) AS hour,
       count(*) AS aircraft, count(*) FILTER (WHERE on_ground = false) AS airborne
FROM bronze_states GROUP BY ingestion_ts
"""

# Reference SQL: top five countries by raw rows.
TOP_COUNTRIES_RAW_SQL = """
SELECT origin_country, count(*) AS records FROM bronze_states GROUP BY ALL
ORDER BY records DESC, origin_country ASC NULLS LAST LIMIT 5
"""

# Reference SQL: five airborne rows with a callsign in a total order.
AIRBORNE_SAMPLE_SQL = """
SELECT icao24, callsign, origin_country, round(baro_altitude, 0) AS alt_m, round(velocity * 3.6, 1) AS speed_kmh
FROM bronze_states WHERE on_ground = false AND callsign IS NOT NULL
ORDER BY ingestion_ts, icao24, time_position, origin_country, callsign, baro_altitude, velocity NULLS LAST
LIMIT 5
"""

# Reference SQL: the four airborne definitions per collection.
AIRBORNE_POLICY_COUNTS_SQL = """
SELECT ingestion_ts, count(*) AS rows,
       count(*) FILTER (WHERE on_ground = false) AS collector_airborne,
       count(*) FILTER (WHERE latitude IS NOT NULL AND NOT coalesce(on_ground, false)) AS profile_airborne,
       count(*) FILTER (WHERE on_ground = false AND callsign IS NOT NULL) AS sample_airborne,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT coalesce(on_ground,
           coalesce(velocity, 0) < 1 AND coalesce(baro_altitude, 0) <= 0)) AS silver_airborne
FROM bronze_states GROUP BY ingestion_ts
"""

# Reference SQL: position age per bronze partition.
POSITION_AGE_REPORT_SQL = """
SELECT ingest_date, hour, count(api_time - time_position) AS with_age,
       count(*) FILTER (WHERE api_time - time_position > 60) AS stale_rows,
       count(*) FILTER (WHERE api_time - time_position < 0) AS negative_age_rows,
       max(api_time - time_position) AS max_age_s
FROM bronze_states GROUP BY ALL
"""

# Reference SQL: hours with no collection or several.
COLLECTION_GAPS_SQL = """
WITH t AS (SELECT CAST(floor(epoch_us(ingestion_ts) / 3600000000) AS BIGINT) AS h, ingestion_ts FROM bronze_states),
g AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM t),
c AS (SELECT h, count(DISTINCT ingestion_ts) AS collections FROM t GROUP BY h)
SELECT CAST(DATE '1970-01-01' + CAST(floor(g.h / 24) AS INTEGER) AS DATE) AS ingest_date,
       CAST(g.h % 24 AS INTEGER) AS hour, coalesce(c.collections, 0) AS collections
FROM g LEFT JOIN c USING (h)
WHERE coalesce(c.collections, 0) <> 1
"""

# Reference SQL: addresses repeated within one collection.
SHARED_ADDRESS_CONFLICTS_SQL = """
SELECT icao24, ingestion_ts, count(*) AS vectors,
       count(DISTINCT (icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
                       baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk,
                       spi, position_source, api_time, ingestion_ts, ingest_date, hour)) AS distinct_vectors,
       count(DISTINCT nullif(callsign, '')) AS distinct_callsigns,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                           THEN (latitude, longitude) END) AS distinct_positions
FROM bronze_states WHERE icao24 IS NOT NULL
GROUP BY icao24, ingestion_ts HAVING count(*) > 1
"""

# Reference SQL: countries with at least one percent of raw rows, counted exactly.
APPROX_COUNTRY_HEAVY_HITTERS_SQL = """
SELECT origin_country, count(*) AS estimated_rows FROM bronze_states GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_states)
"""

# Reference SQL: bronze rows inside the default collection box.
FILTER_COLLECTION_BOX_SQL = """
SELECT * FROM bronze_states
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -34.0 AND 6.0 AND longitude BETWEEN -74.0 AND -34.0
"""

# Reference SQL: bronze, positioned and kept rows per partition.
DEDUP_AUDIT_SQL = """
WITH k AS (
  SELECT ingest_date, hour, count(*) AS kept_rows FROM (
    SELECT ingest_date, hour, row_number() OVER (PARTITION BY icao24, time_position ORDER BY ingestion_ts DESC) AS rn
    FROM bronze_states WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1 GROUP BY ALL),
b AS (SELECT ingest_date, hour, count(*) AS bronze_rows,
             count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS positioned_rows
      FROM bronze_states GROUP BY ALL)
SELECT b.ingest_date, b.hour, b.bronze_rows, b.positioned_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       b.positioned_rows - coalesce(k.kept_rows, 0) AS superseded_rows
FROM b LEFT JOIN k USING (ingest_date, hour)
"""


# Transponder codes reserved for emergencies: unlawful interference, radio failure, general emergency.
EMERGENCY_SQUAWKS = {"7500": "unlawful_interference", "7600": "radio_failure", "7700": "emergency"}


def emergency_squawks(bronze: DataFrame) -> DataFrame:
    """Aircraft that set an emergency transponder code: per (icao24, squawk), the
    first and last collection with it, how many vectors carried it and the callsigns used."""
    codes = list(EMERGENCY_SQUAWKS)
    meaning = F.create_map(*[F.lit(x) for kv in EMERGENCY_SQUAWKS.items() for x in kv])
    return (
        bronze.where(F.col("squawk").isin(codes) & F.col("icao24").isNotNull())
        .groupBy("icao24", "squawk")
        .agg(
            F.min("ingestion_ts").alias("first_seen"),
            F.max("ingestion_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("vectors"),
            F.array_sort(F.collect_set(F.nullif(F.col("callsign"), F.lit("")))).alias("callsigns"),
        )
        .withColumn("meaning", meaning[F.col("squawk")])
    )


# Reference SQL: emergency transponder codes per aircraft.
EMERGENCY_SQUAWKS_SQL = """
SELECT icao24, squawk, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen, count(*) AS vectors,
       coalesce(list_sort(list(DISTINCT nullif(callsign, '')) FILTER (WHERE nullif(callsign, '') IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS callsigns,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                   ELSE 'emergency' END AS meaning
FROM bronze_states WHERE squawk IN ('7500', '7600', '7700') AND icao24 IS NOT NULL
GROUP BY icao24, squawk
"""


# How a position was obtained, by the position_source code of a state vector.
POSITION_SOURCES = ((0, "adsb"), (1, "asterix"), (2, "mlat"), (3, "flarm"))


def position_source_mix(bronze: DataFrame) -> DataFrame:
    """Per UTC collection date: vectors by position source, and the share not from ADS-B."""
    src = F.col("position_source")
    known = [code for code, _ in POSITION_SOURCES]
    return (
        bronze.groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("vectors"),
            *[F.count_if(src == F.lit(code)).alias(name) for code, name in POSITION_SOURCES],
            F.count_if(src.isNull() | ~src.isin(known)).alias("unknown"),
        )
        .withColumn(
            "non_adsb_share",
            F.try_divide(F.col("vectors") - F.col("adsb") - F.col("unknown"), F.col("vectors") - F.col("unknown")),
        )
    )


# Reference SQL: position sources per collection date.
POSITION_SOURCE_MIX_SQL = """
SELECT ingest_date, count(*) AS vectors,
       count(*) FILTER (WHERE position_source = 0) AS adsb,
       count(*) FILTER (WHERE position_source = 1) AS asterix,
       count(*) FILTER (WHERE position_source = 2) AS mlat,
       count(*) FILTER (WHERE position_source = 3) AS flarm,
       count(*) FILTER (WHERE position_source IS NULL OR position_source NOT IN (0, 1, 2, 3)) AS unknown,
       CASE WHEN count(*) FILTER (WHERE position_source IN (0, 1, 2, 3)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE position_source IN (1, 2, 3))
                 / count(*) FILTER (WHERE position_source IN (0, 1, 2, 3)) END AS non_adsb_share
FROM bronze_states GROUP BY ingest_date
"""
