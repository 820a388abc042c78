"""Data-quality checks for bronze and silver.

Every report is one aggregation pass: each rule becomes a ``count_if`` in a
single ``agg``, and the one-row result is unpivoted into one row per rule.
Rules are data (tuples), so adding a rule adds a column to the same pass,
not another scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions.columns import utc_date, utc_hour
from flightlake.schemas import BRONZE, REGION_LABELS


@dataclass(frozen=True)
class Rule:
    rule: str
    column_name: str
    failing: Column  # true on rows that break the rule


def rule_report(df: DataFrame, rules: list[Rule], extra=()) -> DataFrame:
    """(rule, column_name, failed) for every rule, zero failures included.

    ``extra`` holds (rule, column_name, aggregate) triples for rules that are not
    row predicates, such as key uniqueness; they run in the same aggregation.
    """
    aggs = [F.count_if(r.failing).alias(f"r{i}") for i, r in enumerate(rules)]
    labels = [(r.rule, r.column_name) for r in rules]
    for j, (rule, column, agg) in enumerate(extra):
        aggs.append(agg.alias(f"r{len(rules) + j}"))
        labels.append((rule, column))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(f"r{i}").alias("failed"))
                for i, (rule, column) in enumerate(labels)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.rule", "r.column_name", "r.failed")


def failing_rules(rules: list[Rule]) -> Column:
    """Array of 'rule:column' names a row breaks (empty when it breaks none)."""
    names = [F.when(r.failing, F.lit(f"{r.rule}:{r.column_name}")) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


# Range rules shared by bronze checks: (column, lower, upper); None means unbounded.
BRONZE_RANGES = (
    ("hour", 0, 23),
    ("latitude", -90, 90),
    ("longitude", -180, 180),
    ("velocity", 0, None),
    ("true_track", 0, 360),
)


def bronze_rules() -> list[Rule]:
    rules = [Rule("not_null", c, F.col(c).isNull()) for c in ("icao24", "ingestion_ts", "ingest_date", "hour")]
    rules += [Rule("range", c, _int_or_float_range(c, lo, hi)) for c, lo, hi in BRONZE_RANGES]
    ts = F.col("ingestion_ts")
    rules.append(Rule("consistency", "ingest_date", F.coalesce(F.col("ingest_date") != utc_date(ts), F.lit(False))))
    rules.append(Rule("consistency", "hour", F.coalesce(F.col("hour") != utc_hour(ts), F.lit(False))))
    return rules


def _int_or_float_range(c: str, lo, hi) -> Column:
    x = F.col(c)
    out = F.lit(False)
    if c != "hour":
        out = F.isnan(x)
    if lo is not None:
        out = out | (x < F.lit(lo))
    if hi is not None:
        out = out | (x > F.lit(hi))
    return x.isNotNull() & out


def validate_bronze(bronze: DataFrame) -> DataFrame:
    return rule_report(bronze, bronze_rules())


def bronze_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that break at least one rule, with the rules they break."""
    return bronze.withColumn("failed_rules", failing_rules(bronze_rules())).where(F.size("failed_rules") > 0)


def report_from_quarantine(spark, quarantined: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rule report counted from quarantined rows, every rule present.

    Quarantined rows carry the names of the rules they break, so the report
    needs no second pass over the checked table.
    """
    names = spark.createDataFrame(
        [(r.rule, r.column_name, f"{r.rule}:{r.column_name}") for r in rules], "rule string, column_name string, name string"
    )
    counts = (
        quarantined.select(F.explode("failed_rules").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("failed"))
    )
    return names.join(counts, "name", "left").select("rule", "column_name", F.coalesce("failed", F.lit(0)).alias("failed"))


def silver_rules() -> list[Rule]:
    rules = [
        Rule("not_null", c, F.col(c).isNull())
        for c in ("icao24", "latitude", "longitude", "on_ground", "region", "ingest_date", "hour")
    ]
    rules += [
        Rule("range", "latitude", _int_or_float_range("latitude", -90, 90)),
        Rule("range", "longitude", _int_or_float_range("longitude", -180, 180)),
        Rule("range", "speed_kmh", _int_or_float_range("speed_kmh", 0, None)),
        Rule("range", "heading_deg", _int_or_float_range("heading_deg", 0, 360)),
        Rule("range", "hour", _int_or_float_range("hour", 0, 23)),
        Rule("blank", "callsign", F.coalesce(F.col("callsign") == F.lit(""), F.lit(False))),
        Rule(
            "domain",
            "region",
            F.coalesce(~F.col("region").isin(*REGION_LABELS), F.lit(False)),
        ),
    ]
    return rules


def validate_silver(silver: DataFrame) -> DataFrame:
    """Silver rules plus key uniqueness (rows minus distinct keys, nulls equal), in one pass."""
    unique = F.count(F.lit(1)) - F.count_distinct(F.struct("icao24", "time_position"))
    return rule_report(silver, silver_rules(), [("unique", "icao24,time_position", unique)])


def check_nulls(df: DataFrame) -> DataFrame:
    """Null count per column (NaN and '' are values), with the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    )
    return counts.select(stacked.alias("s"), "_rows").select(
        "s.column_name", "s.null_count", F.col("_rows").alias("row_count")
    )


def check_ranges(df: DataFrame, bounds=BRONZE_RANGES) -> DataFrame:
    """Per checked column: bounds, non-null values, and values out of range (NaN included)."""
    aggs = []
    for i, (c, lo, hi) in enumerate(bounds):
        aggs += [F.count(F.col(c)).alias(f"c{i}"), F.count_if(_int_or_float_range(c, lo, hi)).alias(f"o{i}")]
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(lo).cast("double").alias("lower"),
                    F.lit(hi).cast("double").alias("upper"),
                    F.col(f"c{i}").alias("checked"),
                    F.col(f"o{i}").alias("out_of_range"),
                )
                for i, (c, lo, hi) in enumerate(bounds)
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.*")


def _converts(c: str, source: T.DataType, target: T.DataType) -> Column:
    """True when a non-null value converts exactly to ``target``."""
    x = F.col(c)
    if isinstance(source, (T.DoubleType, T.FloatType)) and isinstance(target, (T.LongType, T.IntegerType)):
        whole = ~F.isnan(x) & (x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18))
        return whole & x.try_cast(target).isNotNull()
    if isinstance(source, T.StringType) and isinstance(target, T.TimestampType):
        return F.try_to_timestamp(x, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")).isNotNull() | x.try_cast(target).isNotNull()
    return x.try_cast(target).isNotNull()


def check_schema(df: DataFrame, expected: T.StructType = BRONZE) -> DataFrame:
    """Columns missing, extra or mistyped against the ``expected`` schema, with failed conversions."""
    found = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for f in expected.fields:
        if f.name not in found:
            rows.append((f.name, f.dataType.simpleString(), None, "missing", None))
        elif found[f.name] == f.dataType:
            rows.append((f.name, f.dataType.simpleString(), found[f.name].simpleString(), "ok", None))
        else:
            rows.append((f.name, f.dataType.simpleString(), found[f.name].simpleString(), "mistyped", (found[f.name], f.dataType)))
    declared = {f.name for f in expected.fields}
    for name, dtype in found.items():
        if name not in declared:
            rows.append((name, None, dtype.simpleString(), "extra", None))
    mistyped = [(r[0], r[4]) for r in rows if r[3] == "mistyped"]
    counts = df.agg(
        F.lit(0).alias("_none"),
        *[
            F.count_if(F.col(name).isNotNull() & ~_converts(name, src, dst)).alias(f"f_{i}")
            for i, (name, (src, dst)) in enumerate(mistyped)
        ],
    )
    index = {name: i for i, (name, _) in enumerate(mistyped)}
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(exp).cast("string").alias("expected_type"),
                    F.lit(fnd).cast("string").alias("found_type"),
                    F.lit(status).alias("status"),
                    (F.col(f"f_{index[name]}") if name in index else F.lit(0)).cast("bigint").alias("failed_values"),
                )
                for name, exp, fnd, status, _ in rows
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.*")


def _sql_union(rows) -> str:
    return "\nUNION ALL\n".join(rows)



# The gold tables: columns with their types, and how many of the first ones form the key.
GOLD = {
    "hourly_traffic": (
        "ingest_date date, hour int, region string, observations bigint, distinct_aircraft bigint, airborne bigint, "
        "grounded bigint, avg_altitude_m double, avg_speed_kmh double",
        3,
    ),
    "region_density": (
        "region string, ingest_date date, hour int, observations bigint, distinct_aircraft bigint, avg_altitude_m double",
        3,
    ),
    "country_ranking": (
        "origin_country string, ingest_date date, region string, observations bigint, distinct_aircraft bigint",
        3,
    ),
    "dim_date": ("ingest_date date, calendar_date date, day_of_week int", 1),
    "dim_region": ("region string", 1),
}


def validate_gold(tables: dict[str, DataFrame], silver_rows: int) -> DataFrame:
    """(rule, table_name, failed) for every rule on the stored gold tables, zero failures included.

    All tables: columns that are missing, extra or of another type; rows with a null outside averages; rows
    beyond the distinct keys. Facts also: impossible counts, keys that a dimension lacks, and how far their
    observations are from the number of silver rows. Hours, weekdays and speeds must lie in their range.
    A rule whose columns are missing counts no rows; ``schema`` reports those columns.
    """
    hour, observations, aircraft = F.col("hour"), F.col("observations"), F.col("distinct_aircraft")
    ranges = {
        "hourly_traffic": ~hour.between(0, 23) | (F.coalesce("avg_speed_kmh", F.lit(0.0)) < 0),
        "region_density": ~hour.between(0, 23),
        "dim_date": ~F.col("day_of_week").between(0, 6),
    }
    reports = []
    for name, (columns, key_size) in GOLD.items():
        table, wanted = tables[name], T.StructType.fromDDL(columns)
        found = {(f.name, f.dataType) for f in table.schema}
        differing = {column for column, _ in found ^ {(f.name, f.dataType) for f in wanted}}
        required = [F.col(c).isNull() for c in table.columns if c in wanted.names and not c.startswith("avg_")]
        counts = {"schema": F.lit(len(differing)), "not_null": F.count_if(reduce(or_, required, F.lit(False)))}
        if not differing:
            counts["unique"] = F.count(F.lit(1)) - F.count_distinct(F.struct(*wanted.names[:key_size]))
            if name in ranges:
                counts["range"] = F.count_if(ranges[name])
            if "observations" in wanted.names:
                impossible = aircraft > observations
                if name == "hourly_traffic":
                    impossible |= F.col("airborne") + F.col("grounded") != observations
                counts["counts"] = F.count_if(impossible)
                dates = tables["dim_date"].select("ingest_date", F.lit(True).alias("_date"))
                regions = tables["dim_region"].select("region", F.lit(True).alias("_region"))
                table = table.join(dates.distinct(), "ingest_date", "left").join(regions.distinct(), "region", "left")
                counts["orphan"] = F.count_if(F.col("_date").isNull() | F.col("_region").isNull())
                counts["total"] = F.abs(F.coalesce(F.sum("observations"), F.lit(0)) - F.lit(silver_rows))
        else:
            rules = ["unique", *["range"] * (name in ranges), *["counts", "orphan", "total"] * ("observations" in wanted.names)]
            counts |= {rule: F.lit(0) for rule in rules}
        row = table.agg(*[count.cast("bigint").alias(rule) for rule, count in counts.items()])
        entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("table_name"), F.col(rule).alias("failed")) for rule in counts])
        reports.append(row.select(F.inline(entries)))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL: the eleven bronze rules.
VALIDATE_BRONZE_SQL = _sql_union(
    [
        "SELECT 'not_null' AS rule, 'icao24' AS column_name, count(*) FILTER (WHERE icao24 IS NULL) AS failed FROM bronze_states",
        "SELECT 'not_null', 'ingestion_ts', count(*) FILTER (WHERE ingestion_ts IS NULL) FROM bronze_states",
        "SELECT 'not_null', 'ingest_date', count(*) FILTER (WHERE ingest_date IS NULL) FROM bronze_states",
        "SELECT 'not_null', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM bronze_states",
        "SELECT 'range', 'hour', count(*) FILTER (WHERE hour < 0 OR hour > 23) FROM bronze_states",
        "SELECT 'range', 'latitude', count(*) FILTER (WHERE isnan(latitude) OR latitude < -90 OR latitude > 90) FROM bronze_states",
        "SELECT 'range', 'longitude', count(*) FILTER (WHERE isnan(longitude) OR longitude < -180 OR longitude > 180) FROM bronze_states",
        "SELECT 'range', 'velocity', count(*) FILTER (WHERE isnan(velocity) OR velocity < 0) FROM bronze_states",
        "SELECT 'range', 'true_track', count(*) FILTER (WHERE isnan(true_track) OR true_track < 0 OR true_track > 360) FROM bronze_states",
        "SELECT 'consistency', 'ingest_date', count(*) FILTER (WHERE ingest_date <> CAST(timezone('UTC', ingestion_ts) AS DATE)) FROM bronze_states",
        "SELECT 'consistency', 'hour', count(*) FILTER (WHERE hour <> hour(timezone('UTC', ingestion_ts))) FROM bronze_states",
    ]
)

# Reference SQL: the fifteen silver rules.
VALIDATE_SILVER_SQL = _sql_union(
    [
        f"SELECT 'not_null' AS rule, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failed FROM silver_states"
        for c in ("icao24", "latitude", "longitude", "on_ground", "region", "ingest_date", "hour")
    ]
    + [
        "SELECT 'range', 'latitude', count(*) FILTER (WHERE isnan(latitude) OR latitude < -90 OR latitude > 90) FROM silver_states",
        "SELECT 'range', 'longitude', count(*) FILTER (WHERE isnan(longitude) OR longitude < -180 OR longitude > 180) FROM silver_states",
        "SELECT 'range', 'speed_kmh', count(*) FILTER (WHERE isnan(speed_kmh) OR speed_kmh < 0) FROM silver_states",
        "SELECT 'range', 'heading_deg', count(*) FILTER (WHERE isnan(heading_deg) OR heading_deg < 0 OR heading_deg > 360) FROM silver_states",
        "SELECT 'range', 'hour', count(*) FILTER (WHERE hour < 0 OR hour > 23) FROM silver_states",
        "SELECT 'blank', 'callsign', count(*) FILTER (WHERE callsign = '') FROM silver_states",
        "SELECT 'unique', 'icao24,time_position', count(*) - count(DISTINCT (icao24, time_position)) FROM silver_states",
        "SELECT 'domain', 'region', count(*) FILTER (WHERE region NOT IN "
        "('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul', 'Fora/Indefinido')) FROM silver_states",
    ]
)

# Reference SQL: null count per bronze column.
CHECK_NULLS_SQL = _sql_union(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count "
        "FROM bronze_states"
        for c in BRONZE.fieldNames()
    ]
)

# Reference SQL: out-of-range counts per checked bronze column.
CHECK_RANGES_SQL = _sql_union(
    [
        "SELECT 'latitude' AS column_name, -90.0 AS lower, 90.0 AS upper, count(latitude) AS checked, "
        "count(*) FILTER (WHERE isnan(latitude) OR latitude < -90 OR latitude > 90) AS out_of_range FROM bronze_states",
        "SELECT 'longitude', -180.0, 180.0, count(longitude), "
        "count(*) FILTER (WHERE isnan(longitude) OR longitude < -180 OR longitude > 180) FROM bronze_states",
        "SELECT 'velocity', 0.0, CAST(NULL AS DOUBLE), count(velocity), "
        "count(*) FILTER (WHERE isnan(velocity) OR velocity < 0) FROM bronze_states",
        "SELECT 'true_track', 0.0, 360.0, count(true_track), "
        "count(*) FILTER (WHERE isnan(true_track) OR true_track < 0 OR true_track > 360) FROM bronze_states",
        "SELECT 'hour', 0.0, 23.0, count(hour), count(*) FILTER (WHERE hour < 0 OR hour > 23) FROM bronze_states",
    ]
)
