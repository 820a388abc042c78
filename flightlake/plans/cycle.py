"""The hourly run over a stored lake, and the refresh of its later layers by one batch.

A store is a folder with ``decoded`` (bronze and quarantine, one folder for each batch taken in), ``silver``, ``gold`` and
``reports``. A batch counts once the ids of its documents are completely written to ``taken``: what a broken
run left behind before that isn't read, and the next run writes over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from flightlake.operators import gold, quality, silver_reports
from flightlake.operators.silver import silver_from_bronze
from flightlake.plans import layers
from flightlake.schemas import BRONZE, DECODED, SILVER
from flightlake.sources import payloads as documents
from flightlake.workspace import complete_batches

FACTS = ("hourly_traffic", "region_density", "country_ranking")
SILVER_ORDER = ("hour", "icao24", "time_position")

# Value ranges of the later layers: column, least and greatest value; None means unbounded.
LAYER_RANGES = {
    "silver": (("latitude", -90, 90), ("longitude", -180, 180), ("speed_kmh", 0, None), ("heading_deg", 0, 360), ("hour", 0, 23)),
    "hourly_traffic": (("hour", 0, 23), ("observations", 1, None), ("avg_speed_kmh", 0, None)),
    "region_density": (("hour", 0, 23), ("observations", 1, None)),
    "country_ranking": (("observations", 1, None),),
    "dim_date": (("day_of_week", 0, 6),),
}


def _add_batch(spark: SparkSession, store: str, decoded: DataFrame, ids: DataFrame) -> None:
    batch = f"batch={complete_batches(spark, f'{store}/taken')}"
    layers.write_clustered(decoded, f"{store}/decoded/{batch}", ("outcome", "ingest_date", "hour"))
    ids.write.mode("overwrite").parquet(f"{store}/taken/{batch}")


def start_store(spark: SparkSession, store: str, bronze: DataFrame) -> None:
    """Begin a store with bronze rows collected earlier."""
    earlier = bronze.withColumn("outcome", F.lit("bronze"))
    _add_batch(spark, store, earlier, spark.createDataFrame([], "payload_id long"))


def _decoded(spark: SparkSession, store: str) -> DataFrame:
    """What the complete batches decoded."""
    schema = StructType([*DECODED.fields]).add("batch", IntegerType())
    return spark.read.schema(schema).parquet(f"{store}/decoded").where(F.col("batch") < complete_batches(spark, f"{store}/taken"))


def stored_bronze(spark: SparkSession, store: str) -> DataFrame:
    """The bronze rows of all complete batches."""
    return documents.bronze_rows(_decoded(spark, store))


def stored_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The documents of all complete batches that can't be decoded."""
    return documents.quarantined(_decoded(spark, store))


def take_in(spark: SparkSession, store: str, landed: DataFrame) -> bool:
    """Decode the landed documents whose ids are new and append their rows to bronze; False if none is new.

    Documents that can't be decoded go to quarantine in the same pass, and count as taken in.
    """
    done = complete_batches(spark, f"{store}/taken")
    taken = spark.read.schema("payload_id long, batch int").parquet(f"{store}/taken").where(F.col("batch") < done)
    new = landed.join(taken, "payload_id", "left_anti").select(*landed.columns)
    if new.isEmpty():
        return False
    _add_batch(spark, store, documents.decode_documents(new), new.select("payload_id"))
    return True


def _report_layers(spark: SparkSession, store: str) -> None:
    """Write schema, null and range checks of every stored table, and the three traffic reports."""
    tables = {"bronze": (stored_bronze(spark, store), BRONZE, quality.BRONZE_RANGES)}
    tables["silver"] = (spark.read.parquet(f"{store}/silver"), SILVER, LAYER_RANGES["silver"])
    for name, (columns, _) in quality.GOLD.items():
        stored = spark.read.parquet(f"{store}/gold/{name}")
        tables[name] = (stored, StructType.fromDDL(columns), LAYER_RANGES.get(name, ()))

    def write(check: str, reports: dict[str, DataFrame]) -> None:
        named = [report.select(F.lit(name).alias("table_name"), "*") for name, report in reports.items()]
        reduce(DataFrame.unionByName, named).write.mode("overwrite").parquet(f"{store}/reports/{check}")

    write("schema", {name: quality.check_schema(table, schema) for name, (table, schema, _) in tables.items()})
    write("nulls", {name: quality.check_nulls(table) for name, (table, *_) in tables.items()})
    write("ranges", {name: quality.check_ranges(table, bounds) for name, (table, _, bounds) in tables.items() if bounds})

    hourly, countries = tables["hourly_traffic"][0], tables["country_ranking"][0]
    reports = {
        "latest_traffic": silver_reports.newest_rows(hourly),
        "region_totals": silver_reports.totals_by_region(hourly),
        "top_countries": silver_reports.totals_by_country(countries),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{store}/reports/{name}")


def run_cycle(spark: SparkSession, store: str, landed: DataFrame) -> DataFrame:
    """Take in landed documents, rebuild silver and gold from all bronze, report; return the stored hourly traffic.

    Silver is built anew, since an appended document may be older than stored
    rows and tie with them on what only bronze records.
    """
    take_in(spark, store, landed)
    silver = silver_from_bronze(stored_bronze(spark, store))
    layers.write_clustered(silver, f"{store}/silver", ("ingest_date",), SILVER_ORDER)
    layers.build_gold(spark, f"{store}/silver", f"{store}/gold")
    _report_layers(spark, store)
    return spark.read.parquet(f"{store}/gold/hourly_traffic")


def _read_gold(spark: SparkSession, store: str, name: str) -> DataFrame:
    columns = quality.GOLD[name][0]
    return spark.read.schema(columns).parquet(f"{store}/gold/{name}").select(*StructType.fromDDL(columns).names)


def _write_facts(spark: SparkSession, silver: DataFrame, folder: str) -> None:
    """The three facts of ``silver``, each partitioned by date."""

    def write(name: str, fact: DataFrame) -> None:
        layers.write_clustered(fact, f"{folder}/{name}", ("ingest_date",), _key(name))

    write("hourly_traffic", gold.hourly_traffic(silver))
    hourly = spark.read.schema(quality.GOLD["hourly_traffic"][0]).parquet(f"{folder}/hourly_traffic")
    write("region_density", hourly.select(*StructType.fromDDL(quality.GOLD["region_density"][0]).names))
    write("country_ranking", gold.country_ranking(silver))


def _key(name: str) -> tuple[str, ...]:
    """The key columns of a gold table, without the date that its folders carry."""
    columns, size = quality.GOLD[name]
    return tuple(c for c in StructType.fromDDL(columns).names[:size] if c != "ingest_date")


def _write_dimensions(spark: SparkSession, store: str) -> None:
    hourly = _read_gold(spark, store, "hourly_traffic")
    for name, rows in {"dim_date": gold.dim_date(hourly), "dim_region": gold.dim_region(hourly)}.items():
        rows.repartition(1).write.mode("overwrite").parquet(f"{store}/gold/{name}")


def build_store(spark: SparkSession, store: str, bronze: DataFrame) -> None:
    """Build silver and gold from ``bronze``, with silver and the facts partitioned by date."""
    layers.write_clustered(silver_from_bronze(bronze), f"{store}/silver", ("ingest_date",), SILVER_ORDER)
    _write_facts(spark, spark.read.schema(SILVER).parquet(f"{store}/silver"), f"{store}/gold")
    _write_dimensions(spark, store)


def _changes(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of ``key`` that were added, removed or changed in any column, with both versions."""
    row = F.struct(*old.columns)
    sides = old.select(*key, row.alias("old"), F.lit(None).cast(old.select(row).schema[0].dataType).alias("new")).unionAll(
        new.select(*key, F.lit(None), F.struct(*old.columns))
    )
    both = sides.groupBy(*key).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)


def _planned_dates(spark: SparkSession, store: str) -> list:
    """Dates that earlier refreshes were about to change in silver without bringing gold to its end."""
    planned = complete_batches(spark, f"{store}/refresh_dates")
    if not planned:
        return []
    dates = spark.read.schema("ingest_date date, batch int").parquet(f"{store}/refresh_dates").where(F.col("batch") < planned)
    if complete_batches(spark, f"{store}/refreshed"):
        finished = spark.read.schema("plans int").parquet(f"{store}/refreshed").agg(F.max("plans")).first()[0]
        dates = dates.where(F.col("batch") >= finished)
    return [row.ingest_date for row in dates.select("ingest_date").distinct().collect()]


def refresh_store(spark: SparkSession, store: str, staging: str, batch: DataFrame) -> DataFrame:
    """Bring silver and gold up to date with a new batch of bronze; return the hourly traffic rows that changed.

    The batch must be collected after everything stored. Only dates whose rows change are
    written, in silver and in each fact; dates left without rows are removed. ``staging`` is an empty
    folder that keeps the recomputed rows and the returned changes.

    A refresh that was broken off is finished by the next one, with the same batch and another staging folder: the
    dates to change are stored before silver changes, and count as open until gold is complete.
    """

    def plan(dates: list) -> None:
        rows = spark.createDataFrame([(date,) for date in dates], "ingest_date date").coalesce(1)
        number = complete_batches(spark, f"{store}/refresh_dates")
        rows.write.mode("overwrite").parquet(f"{store}/refresh_dates/batch={number}")

    unfinished = _planned_dates(spark, store)
    dates, emptied = layers.merge_into_silver(spark, f"{store}/silver", f"{staging}/silver", batch, before_write=plan)
    layers.drop_partitions(spark, f"{store}/silver", emptied)
    dates = sorted({*dates, *unfinished})
    affected = F.col("ingest_date").isin(dates)
    _write_facts(spark, spark.read.schema(SILVER).parquet(f"{store}/silver").where(affected), f"{staging}/gold")
    for name in FACTS:
        table = f"{store}/gold/{name}"
        fresh = spark.read.schema(quality.GOLD[name][0]).parquet(f"{staging}/gold/{name}")
        key = ("ingest_date", *_key(name))
        _changes(_read_gold(spark, store, name).where(affected), fresh, key).write.parquet(f"{staging}/changes/{name}")
        changed = {row[0] for row in spark.read.parquet(f"{staging}/changes/{name}").select("ingest_date").distinct().collect()}
        if changed:
            rows = fresh.where(F.col("ingest_date").isin(list(changed)))
            layers.write_clustered(rows, table, ("ingest_date",), _key(name), partitionOverwriteMode="dynamic")
            left = {row[0] for row in rows.select("ingest_date").distinct().collect()}
            layers.drop_partitions(spark, table, sorted(changed - left))
    if dates:
        _write_dimensions(spark, store)
        plans, runs = (complete_batches(spark, f"{store}/{name}") for name in ("refresh_dates", "refreshed"))
        spark.range(1).select(F.lit(plans).alias("plans")).coalesce(1).write.mode("overwrite").parquet(f"{store}/refreshed/batch={runs}")
    return spark.read.parquet(f"{staging}/changes/hourly_traffic").select(
        "ingest_date",
        "hour",
        "region",
        "change",
        F.col("old.observations").alias("old_observations"),
        F.col("new.observations").alias("new_observations"),
    )
