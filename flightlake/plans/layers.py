"""Layer jobs: rebuild silver from bronze, gold from silver, or both; merge
newly arrived bronze into silver; bring the older collector's bronze in.

Writes go through :func:`write_clustered`, which asks adaptive execution to
rebalance rows on the table's partition columns: rows of one date (or hour)
meet in few tasks, so each partition directory gets few, large files, and a
date too big for one task is split into advisory-size pieces. Unlike range
partitioning, this needs no sampling pass over the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions.columns import whole_number
from flightlake.operators import gold
from flightlake.operators.silver import (
    dedup_latest,
    filter_positioned,
    normalize_states,
    silver_from_bronze,
)
from flightlake.schemas import BRONZE, BRONZE_COLUMNS, REGION_BOXES, SILVER, SILVER_COLUMNS

STAGES = ("silver", "gold", "all")
GOLD_TABLES = ("hourly_traffic", "region_density", "country_ranking", "dim_date", "dim_region")


def _has_data_file(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet file lies anywhere under ``path``; the listing stops at the first one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def require_files(spark: SparkSession, path: str, schema, what: str) -> DataFrame:
    """Read a Parquet table, failing when the path is missing or holds no data files."""
    try:
        df = spark.read.schema(schema).parquet(path)
        found = _has_data_file(spark, path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"{what}: no files at {path}") from exc
        raise
    if not found:
        raise FileNotFoundError(f"{what}: no files at {path}")
    return df


def write_clustered(
    df: DataFrame, path: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...] = (), mode: str = "overwrite", **options
) -> None:
    """Write ``df`` partitioned by ``partition_by``; rows inside each file sorted by ``sort_by``."""
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str, boxes=REGION_BOXES) -> int:
    """Replace silver with the deduplicated, normalized form of all of bronze; return its row count."""
    bronze = require_files(spark, bronze_path, BRONZE, "bronze")
    write_clustered(silver_from_bronze(bronze, boxes), silver_path, ("ingest_date",), ("hour", "icao24", "time_position"))
    return written_rows(spark, silver_path)


def written_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet table, answered from file footers."""
    return spark.read.parquet(path).count()


def build_gold(spark: SparkSession, silver_path: str, gold_dir: str) -> DataFrame:
    """Replace the five gold tables; return (table_name, row_count) per table.

    Silver is scanned twice: once for the hourly facts and once for the
    country facts. The density fact and both dimensions are derived from the
    written hourly table, whose rows cover every silver date and region.
    """
    silver = require_files(spark, silver_path, SILVER, "silver")
    counts = []

    def write(name: str, df: DataFrame) -> None:
        # Gold rows are bounded by the time span times regions and countries, not
        # by the data volume: one sorted file per table, with no sampling pass.
        gold.sort_within(name, df.repartition(1)).write.mode("overwrite").parquet(f"{gold_dir}/{name}")
        counts.append((name, written_rows(spark, f"{gold_dir}/{name}")))

    write("hourly_traffic", gold.hourly_traffic(silver))
    hourly = spark.read.parquet(f"{gold_dir}/hourly_traffic")
    write(
        "region_density",
        hourly.select("region", "ingest_date", "hour", "observations", "distinct_aircraft", "avg_altitude_m"),
    )
    write("country_ranking", gold.country_ranking(silver))
    write("dim_date", gold.dim_date(hourly))
    write("dim_region", gold.dim_region(hourly))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_layers(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_dir: str, stage: str = "all"
) -> DataFrame:
    """Rebuild silver, gold or both in one run; return (table_name, row_count) per rebuilt table."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    rows: list[tuple[str, int]] = []
    if stage in ("silver", "all"):
        rows.append(("silver", build_silver(spark, bronze_path, silver_path)))
    if stage in ("gold", "all"):
        rows += [(r.table_name, r.row_count) for r in build_gold(spark, silver_path, gold_dir).collect()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _partition_dir(table_dir: str, date) -> str:
    return f"{table_dir.rstrip('/')}/ingest_date={date.isoformat()}"


def drop_partitions(spark: SparkSession, table_dir: str, dates: list) -> None:
    """Remove the ``ingest_date`` folders of ``dates`` from a table the calling job created itself."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in [_partition_dir(table_dir, d) for d in dates]:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)


def _merge_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Silver rows side by side with the normalized new rows of their key, and what follows from each pair.

    ``row`` is the silver row to keep, null for a further stored copy of a key that arrives again. ``lost`` and
    ``gained`` are the dates whose rows change by the pair, or null. Both sides are shuffled once, by key: the
    choice of the latest copy and the join share that shuffle. The key is a struct, in which nulls are equal.
    """
    keys = ("icao24", "time_position")
    others = [c for c in SILVER_COLUMNS if c not in keys]
    key = F.struct(*keys).alias("key")
    by_output = [F.col(c).asc_nulls_last() for c in others]
    latest = F.col("ingestion_ts").desc_nulls_last()
    new = dedup_latest(
        incoming.select(key, "last_contact", *others), ("key",), [latest, F.col("last_contact").desc_nulls_last(), *by_output]
    ).select("key", F.struct(*others).alias("new"))
    copies = F.row_number().over(Window.partitionBy("key").orderBy(latest, *by_output))
    old = existing.select(key, *others).withColumn("copy", copies).select("key", "copy", F.struct(*others).alias("old"))

    arrived, further = F.col("new").isNotNull(), F.col("copy") > 1
    older = F.col("old.ingestion_ts").isNull() | (F.col("old.ingestion_ts") <= F.col("new.ingestion_ts"))
    surplus = arrived & F.coalesce(further, F.lit(False))
    replaced = arrived & ~surplus & F.coalesce(older, F.lit(False))
    differs = replaced & ~F.col("old").eqNullSafe(F.col("new"))
    kept = F.when(replaced, F.col("new")).otherwise(F.col("old"))
    return old.join(new, "key", "full_outer").select(
        F.when(~surplus, F.struct(*[F.col("key")[c].alias(c) for c in keys], *[kept[c].alias(c) for c in others])).alias("row"),
        F.when(surplus | differs, F.col("old.ingest_date")).alias("lost"),
        F.when(differs, F.col("new.ingest_date")).alias("gained"),
    )


def _time_cell() -> Column:
    """The ten minutes of a position, as one of 65,536 numbers that recur after 15 months; -1 without a time."""
    return F.coalesce(F.pmod(F.expr("time_position div 600"), F.lit(65_536)), F.lit(-1))


def merge_into_silver(
    spark: SparkSession,
    table_dir: str,
    staging_dir: str,
    new_bronze: DataFrame,
    boxes=REGION_BOXES,
    before_write: Callable[[list], None] | None = None,
) -> tuple[list, list]:
    """Upsert new bronze into the silver table at ``table_dir``, rewriting only affected dates.

    The new rows are normalized exactly as in a full rebuild. For every key they
    carry, the kept copy is chosen among the existing row and the new rows:
    latest collection first; on a tie a new row beats the existing one; then the
    rebuild's own order. Only dates that lose or gain a row
    are rewritten, with dynamic partition overwrite; an older copy changes nothing.

    Only stored rows from the same ten minutes as some new row can share its key, so
    a small batch is compared with a small part of silver. The merged rows are stored
    under ``staging_dir`` as they leave the join, since the dates to rewrite are known
    only when all keys are compared. From there, and from the part of the table that
    wasn't compared, each row of these dates is shuffled and written once, into the
    table. Dynamic overwrite replaces the read files only after all rows are written.
    ``before_write`` is given these dates before the table changes.

    Returns (rewritten dates, emptied dates). An emptied date has no rows left;
    its folder still holds the old files until the owner of the table removes
    it with :func:`drop_partitions`.
    """
    existing = spark.read.schema(SILVER).parquet(table_dir)
    incoming = normalize_states(filter_positioned(new_bronze), boxes, keep=("last_contact",))
    # At most 65,537 numbers, however large the batch.
    incoming.select(_time_cell().alias("cell")).distinct().coalesce(1).write.mode("overwrite").parquet(f"{staging_dir}/cells")
    cells = F.broadcast(spark.read.parquet(f"{staging_dir}/cells"))
    near, far = (existing.join(cells, _time_cell() == F.col("cell"), how) for how in ("left_semi", "left_anti"))
    _merge_by_key(near, incoming).write.mode("overwrite").parquet(f"{staging_dir}/merged")
    merged = spark.read.parquet(f"{staging_dir}/merged")
    changed = merged.select(F.explode(F.array("lost", "gained")).alias("date")).where("date IS NOT NULL").distinct()
    dates = sorted(r.date for r in changed.collect())
    if not dates:
        return [], []
    rewritten = merged.select("row.*").unionByName(far).where(F.col("ingest_date").isin(dates))
    still = {r.ingest_date for r in rewritten.select("ingest_date").distinct().collect()}
    if before_write:
        before_write(dates)
    order_in_files = ("hour", "icao24", "time_position")
    write_clustered(rewritten, table_dir, ("ingest_date",), order_in_files, partitionOverwriteMode="dynamic")
    return dates, [d for d in dates if d not in still]


# Conversions of the older collector's columns to bronze types: column -> expression.
def _legacy_conversions() -> dict:
    return {
        "time_position": whole_number("time_position"),
        "position_source": whole_number("position_source").try_cast("int"),
        "ingestion_ts": F.col("ingestion_ts").try_cast("timestamp"),
        "ingest_date": F.col("ingest_date").try_cast("date"),
        "hour": F.col("hour").try_cast("int"),
    }


def harmonize_legacy(legacy: DataFrame) -> DataFrame:
    """The older collector's rows in bronze types; values that do not convert become null."""
    conv = _legacy_conversions()
    return legacy.select(
        *[
            (conv[c] if c in conv else F.col(c)).cast(BRONZE[c].dataType).alias(c)
            for c in BRONZE_COLUMNS
        ]
    )


def legacy_conversion_failures(legacy: DataFrame) -> DataFrame:
    """Per converted column, the legacy values that were present but did not convert."""
    conv = _legacy_conversions()
    counts = legacy.agg(
        *[F.count_if(F.col(c).isNotNull() & e.isNull()).alias(c) for c, e in conv.items()]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failed")) for c in conv])
    )
    return counts.select(stacked.alias("s")).select("s.*")


def combine_bronze(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current bronze unchanged plus harmonized legacy rows; nothing deduplicated."""
    return current.select(*BRONZE_COLUMNS).unionByName(harmonize_legacy(legacy))


def write_bronze_table(bronze: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_clustered(bronze, path, ("ingest_date", "hour"), mode=mode)
