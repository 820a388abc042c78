"""Runnable jobs: each function takes a session and a root folder holding the
layer tables (``<root>/<table>.parquet``) and returns the job's DataFrame.

These are thin: they read the tables the job needs with their declared
schemas and hand them to the DataFrame functions in ``operators``,
``sources``, ``plans`` and ``streaming``, which hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import (
    bronze_reports,
    encounters,
    gold,
    graph,
    history,
    holding,
    lines,
    models,
    positions,
    quality,
    routes,
    silver_reports,
    snapshots,
    tracks,
    traffic,
)
from flightlake.plans import cycle, layers
from flightlake.schemas import BRONZE, BRONZE_COLUMNS, DECODED, SILVER, SILVER_COLUMNS
from flightlake.sources import payloads as payload_docs
from flightlake.sources.tables import read_bronze, read_legacy_bronze, read_payloads, read_silver, read_table, table_path
from flightlake.streaming import jobs as streams
from flightlake.streaming import landing
from flightlake.workspace import new_work_dir


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return gold.hourly_traffic(read_silver(spark, root))


def region_density(spark: SparkSession, root: str) -> DataFrame:
    return gold.region_density(read_silver(spark, root))


def country_ranking(spark: SparkSession, root: str) -> DataFrame:
    return gold.country_ranking(read_silver(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_date(read_silver(spark, root))


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_region(read_silver(spark, root))


def star_join_traffic(spark: SparkSession, root: str) -> DataFrame:
    return gold.star_join_traffic(read_silver(spark, root))


def slice_facts(spark: SparkSession, root: str) -> DataFrame:
    return gold.slice_facts(read_silver(spark, root))


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    return silver_reports.region_totals(read_silver(spark, root))


def latest_traffic(spark: SparkSession, root: str) -> DataFrame:
    return silver_reports.latest_traffic(read_silver(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return silver_reports.top_countries(read_silver(spark, root))


def aircraft_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return traffic.aircraft_daily_activity(read_silver(spark, root))


def aircraft_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return traffic.aircraft_first_seen(read_silver(spark, root))


def altitude_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.altitude_band_profile(read_silver(spark, root))


def busiest_hours_per_region(spark: SparkSession, root: str) -> DataFrame:
    return traffic.busiest_hours_per_region(read_silver(spark, root))


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.callsign_changes(read_silver(spark, root))


def country_region_matrix(spark: SparkSession, root: str) -> DataFrame:
    return traffic.country_region_matrix(read_silver(spark, root))


def country_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    return traffic.country_share_by_region(read_silver(spark, root))


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    return traffic.grid_density(read_silver(spark, root))


def region_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.region_day_over_day(read_silver(spark, root))


def rolling_24h_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.rolling_24h_region_traffic(read_silver(spark, root))


def traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_rollup(read_silver(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekday_hour_profile(read_silver(spark, root))


def vertical_phase_counts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.vertical_phase_counts(read_silver(spark, root))


def approx_hourly_distinct_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_hourly_distinct_aircraft(read_silver(spark, root))


def approx_altitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_altitude_quantiles(read_silver(spark, root))


def sampled_region_share(spark: SparkSession, root: str) -> DataFrame:
    return traffic.sampled_region_share(read_silver(spark, root))


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    return tracks.flight_segments(read_silver(spark, root))


def track_distance_daily(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_distance_daily(read_silver(spark, root))


def implausible_jumps(spark: SparkSession, root: str) -> DataFrame:
    return tracks.implausible_jumps(read_silver(spark, root))


def region_transitions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.region_transitions(read_silver(spark, root))


def aircraft_callsign_history(spark: SparkSession, root: str) -> DataFrame:
    return tracks.aircraft_callsign_history(read_silver(spark, root))


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.partition_counts(read_bronze(spark, root))


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.collection_summary(read_bronze(spark, root))


def top_countries_raw(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.top_countries_raw(read_bronze(spark, root))


def airborne_sample(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.airborne_sample(read_bronze(spark, root))


def airborne_policy_counts(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.airborne_policy_counts(read_bronze(spark, root))


def position_age_report(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.position_age_report(read_bronze(spark, root))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.collection_gaps(read_bronze(spark, root))


def shared_address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.shared_address_conflicts(read_bronze(spark, root))


def approx_country_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.approx_country_heavy_hitters(read_bronze(spark, root))


def filter_collection_box(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.filter_collection_box(read_bronze(spark, root))


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.dedup_audit(read_bronze(spark, root))


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_nulls(read_bronze(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(read_bronze(spark, root))


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_schema(read_legacy_bronze(spark, root))


def validate_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Writes failing rows with the rules they break, and the report, then returns the report."""
    bronze = read_bronze(spark, root)
    work = new_work_dir(spark, "validate-bronze")
    quality.bronze_quarantine(bronze).write.mode("overwrite").parquet(f"{work}/quarantine")
    quarantined = spark.read.parquet(f"{work}/quarantine")
    report = quality.report_from_quarantine(spark, quarantined, quality.bronze_rules())
    report.write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def validate_silver(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "validate-silver")
    quality.validate_silver(read_silver(spark, root)).write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def validate_gold(spark: SparkSession, root: str) -> DataFrame:
    """Stores the gold tables, checks them as stored, writes the report and returns it."""
    work = new_work_dir(spark, "validate-gold")
    layers.build_gold(spark, table_path(root, "silver_states"), f"{work}/gold")
    tables = {name: spark.read.parquet(f"{work}/gold/{name}") for name in quality.GOLD}
    quality.validate_gold(tables, read_silver(spark, root).count()).write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def invalid_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Writes quarantined documents with their reason, then returns the list of invalid payloads."""
    docs = read_payloads(spark, root)
    work = new_work_dir(spark, "invalid-payloads")
    payload_docs.invalid_documents(docs).write.mode("overwrite").parquet(work)
    return spark.read.parquet(work).select("payload_id", "landed_ts", "reason")


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payload_docs.duplicate_payloads(read_payloads(spark, root))


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    return payload_docs.landing_delay_report(read_payloads(spark, root))


def archive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Appends every body as one text line to a fresh archive, then reads the archive back."""
    work = new_work_dir(spark, "archive")
    payload_docs.write_archive(read_payloads(spark, root), work)
    return spark.read.text(work).select(F.col("value").alias("line"))


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Decodes landed payloads into a fresh bronze folder (undecodable ones to quarantine)."""
    work = new_work_dir(spark, "ingest")
    payload_docs.write_decoded(payload_docs.decode_documents(read_payloads(spark, root)), work)
    return payload_docs.bronze_rows(spark.read.schema(DECODED).parquet(work))


def stream_ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    landing.landing_stream(spark, streams.payload_stream(spark, root), work, f"{work}/checkpoint")
    return landing.landed_bronze(spark, work)


def live_positions(spark: SparkSession, root: str) -> DataFrame:
    """Takes landed payloads into a fresh store as a stream and returns the latest position of every aircraft."""
    work = new_work_dir(spark, "live")
    landing.landing_stream(spark, streams.payload_stream(spark, root), work, f"{work}/checkpoint", live=True)
    return landing.live_positions(spark, work)


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_profile(read_payloads(spark, root))


def snapshot_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_top_countries(read_payloads(spark, root))


def snapshot_airborne_sample(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_airborne_sample(read_payloads(spark, root))


def snapshot_first_record(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_first_record(read_payloads(spark, root))


def stream_collection_summary(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-collection-summary")
    streams.collection_summary_stream(spark, streams.payload_stream(spark, root), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("payload_id", "ingestion_ts", "vectors", "airborne")


def stream_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-hourly-traffic")
    streams.hourly_traffic_stream(spark, streams.bronze_stream(spark, root), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("ingest_date", "hour", "region", "observations", "airborne")


def stream_dedup_positions(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-dedup")
    streams.dedup_positions_stream(spark, streams.bronze_stream(spark, root), f"{work}/out", f"{work}/checkpoint")
    return streams.read_first_copies(spark, f"{work}/out")


def stream_flight_sessions(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-sessions")
    streams.flight_sessions_stream(spark, streams.bronze_stream(spark, root), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("icao24", "session_start", "last_event", "events")


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds silver from all of bronze into a fresh folder and returns the written table."""
    out = f"{new_work_dir(spark, 'silver')}/silver"
    layers.build_silver(spark, table_path(root, "bronze_states"), out)
    return spark.read.schema(SILVER).parquet(out).select(*SILVER_COLUMNS)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the five gold tables from silver into a fresh folder; returns their row counts."""
    out = f"{new_work_dir(spark, 'gold')}/gold"
    return layers.build_gold(spark, table_path(root, "silver_states"), out)


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of silver, then gold, from bronze into a fresh folder; returns table sizes."""
    work = new_work_dir(spark, "refresh")
    return layers.refresh_layers(spark, table_path(root, "bronze_states"), f"{work}/silver", f"{work}/gold", "all")


def harmonize_legacy_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Writes current and converted legacy bronze as one partitioned table, plus a conversion report."""
    legacy = read_legacy_bronze(spark, root)
    work = new_work_dir(spark, "harmonize")
    layers.legacy_conversion_failures(legacy).write.mode("overwrite").parquet(f"{work}/conversion_failures")
    layers.write_bronze_table(layers.combine_bronze(read_bronze(spark, root), legacy), f"{work}/bronze")
    return spark.read.schema(BRONZE).parquet(f"{work}/bronze").select(*BRONZE_COLUMNS)


def callsign_address_groups(spark: SparkSession, root: str) -> DataFrame:
    """Label propagation checkpoints each round into the session's checkpoint folder."""
    return graph.callsign_address_groups(read_silver(spark, root))


def ground_state_model(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for bronze rows without a ground flag; the held-out report is written beside them."""
    predictions, report = models.ground_state_model(read_bronze(spark, root))
    work = new_work_dir(spark, "ground-model")
    spark.createDataFrame(
        [(report.model_accuracy, report.rule_accuracy, report.train_rows, report.holdout_rows)],
        "model_accuracy double, rule_accuracy double, train_rows bigint, holdout_rows bigint",
    ).write.mode("overwrite").parquet(f"{work}/report")
    return predictions


def traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.traffic_forecast(read_silver(spark, root))


def track_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.track_anomaly_scores(read_silver(spark, root))


def position_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return models.position_hotspots(read_silver(spark, root))


def emergency_squawks(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.emergency_squawks(read_bronze(spark, root))


def position_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return bronze_reports.position_source_mix(read_bronze(spark, root))


def ground_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    return tracks.ground_turnarounds(read_silver(spark, root))


def squawk_changes(spark: SparkSession, root: str) -> DataFrame:
    return tracks.squawk_changes(read_bronze(spark, root))


def incremental_silver_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stores silver by date, merges newly arrived bronze into it and returns the merged table."""
    work = new_work_dir(spark, "silver-merge")
    table = f"{work}/silver"
    layers.write_clustered(read_silver(spark, root), table, ("ingest_date",), ("hour", "icao24", "time_position"))
    _, emptied = layers.merge_into_silver(spark, table, f"{work}/staging", read_bronze(spark, root))
    layers.drop_partitions(spark, table, emptied)
    return spark.read.schema(SILVER).parquet(table).select(*SILVER_COLUMNS)


def hourly_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Takes landed documents into a store that begins with ``bronze_states``, and returns its new hourly traffic."""
    store = new_work_dir(spark, "cycle")
    cycle.start_store(spark, store, read_bronze(spark, root))
    return cycle.run_cycle(spark, store, read_payloads(spark, root))


def incremental_refresh(spark: SparkSession, root: str, last_hours: int = 24) -> DataFrame:
    """Builds silver and gold without the last hours of bronze, adds those, and returns what changed in hourly traffic."""
    bronze, store = read_bronze(spark, root), new_work_dir(spark, "refresh-batch")
    latest = bronze.agg(F.unix_micros(F.max("ingestion_ts"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(latest - last_hours * 3_600_000_000))
    cycle.build_store(spark, store, bronze.where(F.col("ingestion_ts") <= cutoff))
    return cycle.refresh_store(spark, store, f"{store}/staging", bronze.where(F.col("ingestion_ts") > cutoff))


def separation_losses(spark: SparkSession, root: str) -> DataFrame:
    return encounters.separation_losses(read_table(spark, root, "dense_states"))


def holding_patterns(spark: SparkSession, root: str) -> DataFrame:
    return holding.holding_patterns(read_table(spark, root, "dense_states"))


def traffic_revisions(spark: SparkSession, root: str) -> DataFrame:
    return history.traffic_revisions(read_bronze(spark, root))


def clock_positions(spark: SparkSession, root: str) -> DataFrame:
    return positions.clock_positions(read_table(spark, root, "dense_states"))


def period_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Stores the aircraft summaries as a gold table and answers from the stored table alone."""
    table = f"{new_work_dir(spark, 'gold')}/aircraft_summaries"
    gold.aircraft_summaries(read_silver(spark, root)).repartition(1).write.parquet(table)
    return gold.period_aircraft(spark.read.parquet(table))


def track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stores the points of simplified tracks and writes each track as a GeoJSON line; returns the points."""
    work = new_work_dir(spark, "track-lines")
    lines.track_lines(read_table(spark, root, "dense_states")).write.parquet(f"{work}/points")
    points = spark.read.parquet(f"{work}/points")
    lines.geojson_lines(points).write.text(f"{work}/geojson")
    return points


def common_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.common_routes(read_table(spark, root, "dense_states"))
