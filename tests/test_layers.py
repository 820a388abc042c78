"""Layer jobs: rebuilds, refresh stages, incremental merge and legacy harmonization."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake import catalog
from flightlake.operators import gold, silver
from flightlake.plans import layers
from flightlake.schemas import BRONZE, SILVER, SILVER_COLUMNS
from flightlake.sources.tables import read_bronze, read_silver, table_path
from tests.conftest import data_dir
from tests.helpers import duck, rows_of_spark
from tests.test_plans import plan


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def test_silver_rebuild_is_repeatable(spark, root, tmp_path):
    bronze = table_path(root, "bronze_states")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    n1 = layers.build_silver(spark, bronze, a)
    n2 = layers.build_silver(spark, bronze, b)
    assert n1 == n2
    ra = Counter(rows_of_spark(spark.read.schema(SILVER).parquet(a).select(*SILVER_COLUMNS)))
    rb = Counter(rows_of_spark(spark.read.schema(SILVER).parquet(b).select(*SILVER_COLUMNS)))
    assert ra == rb and sum(ra.values()) == n1
    assert any(p.name.startswith("ingest_date=") for p in (tmp_path / "a").iterdir())


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        layers.build_silver(spark, str(tmp_path / "nothing"), str(tmp_path / "silver"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        layers.build_gold(spark, str(tmp_path / "empty"), str(tmp_path / "gold"))


def test_unknown_stage_rejected_before_writing(spark, root, tmp_path):
    with pytest.raises(ValueError):
        layers.refresh_layers(spark, table_path(root, "bronze_states"), str(tmp_path / "s"), str(tmp_path / "g"), "bronze")
    assert not (tmp_path / "s").exists() and not (tmp_path / "g").exists()


def test_gold_tables_match_queries_and_invariants(spark, root, tmp_path):
    out = str(tmp_path / "gold")
    counts = {r.table_name: r.row_count for r in layers.build_gold(spark, table_path(root, "silver_states"), out).collect()}
    silver = read_silver(spark, root)
    for name in layers.GOLD_TABLES:
        written = spark.read.parquet(f"{out}/{name}")
        expected = getattr(gold, name)(silver)
        assert counts[name] == written.count()
        assert Counter(rows_of_spark(written.select(*expected.columns))) == Counter(rows_of_spark(expected))
    hourly = spark.read.parquet(f"{out}/hourly_traffic")
    assert hourly.where(F.col("airborne") + F.col("grounded") != F.col("observations")).count() == 0
    assert hourly.where(F.col("distinct_aircraft") > F.col("observations")).count() == 0
    assert hourly.agg(F.sum("observations")).first()[0] == silver.count()
    assert hourly.join(spark.read.parquet(f"{out}/dim_date"), "ingest_date", "left_anti").count() == 0
    rows = gold.sort_mart("hourly_traffic", spark.read.parquet(f"{out}/hourly_traffic")).collect()
    keys = [(r.ingest_date, r.hour, r.region) for r in rows]
    assert keys == sorted(keys)


def test_refresh_all_twice_gives_same_counts(spark, root, tmp_path):
    bronze = table_path(root, "bronze_states")
    runs = []
    for i in range(2):
        df = layers.refresh_layers(spark, bronze, str(tmp_path / f"s{i}"), str(tmp_path / f"g{i}"))
        runs.append(sorted((r.table_name, r.row_count) for r in df.collect()))
    assert runs[0] == runs[1] and len(runs[0]) == 6


def _text_schema(schema):
    """The schema with dates and timestamps as text, so test rows can be written as literals."""
    kinds = {"timestamp": "string", "date": "string"}
    return ", ".join(f"{f.name} {kinds.get(f.dataType.simpleString(), f.dataType.simpleString())}" for f in schema.fields)


def test_merge_rewrites_only_touched_dates_and_drops_emptied(spark, tmp_path):
    # Made-up rows for the test: key A moves from 2024-01-01 to 2024-01-03, key B stays untouched.
    silver_rows = [
        ("a00001", None, "X", 100, -46.0, -23.0, 1.0, 1.0, 0.0, 0.0, False, "2024-01-01 10:00:00", "2024-01-01", 10, "Sudeste"),
        ("b00002", None, "X", 200, -46.0, -23.0, 1.0, 1.0, 0.0, 0.0, False, "2024-01-02 10:00:00", "2024-01-02", 10, "Sudeste"),
    ]
    silver = spark.createDataFrame(silver_rows, _text_schema(SILVER)).select(
        *[F.col(f.name).cast(f.dataType) for f in SILVER.fields]
    )
    table = str(tmp_path / "silver")
    layers.write_clustered(silver, table, ("ingest_date",), ("hour",))
    bronze_rows = [
        ("a00001", "NEW1", "X", 100, 101, -46.0, -23.0, 1.0, False, 10.0, 0.0, 0.0, 1.0, None, False, 0, 100,
         "2024-01-03 05:00:00", "2024-01-03", 5)
    ]
    bronze = spark.createDataFrame(bronze_rows, _text_schema(BRONZE)).select(
        *[F.col(f.name).cast(f.dataType) for f in BRONZE.fields]
    )
    before = (tmp_path / "silver" / "ingest_date=2024-01-02").stat().st_mtime_ns
    touched, emptied = layers.merge_into_silver(spark, table, str(tmp_path / "staging"), bronze)
    assert [str(d) for d in touched] == ["2024-01-01", "2024-01-03"]
    assert [str(d) for d in emptied] == ["2024-01-01"]
    layers.drop_partitions(spark, table, emptied)
    assert not (tmp_path / "silver" / "ingest_date=2024-01-01").exists()
    assert (tmp_path / "silver" / "ingest_date=2024-01-02").stat().st_mtime_ns == before
    result = {(r.icao24, r.callsign, str(r.ingest_date)) for r in spark.read.parquet(table).collect()}
    assert result == {("a00001", "NEW1", "2024-01-03"), ("b00002", None, "2024-01-02")}
    # The same batch again, and an older copy of a stored key, change no date.
    assert layers.merge_into_silver(spark, table, str(tmp_path / "again"), bronze) == ([], [])
    older = bronze.withColumn("ingestion_ts", F.col("ingestion_ts") - F.expr("interval 5 days"))
    assert layers.merge_into_silver(spark, table, str(tmp_path / "older"), older) == ([], [])


def _state(schema, icao24, time_position, day, **other):
    """A made-up row of ``schema``, collected at noon of a day of January 2024."""
    row = dict.fromkeys(schema.names) | {"icao24": icao24, "time_position": time_position, "latitude": -23.0, "longitude": -46.0}
    row |= {"on_ground": False, "ingestion_ts": f"2024-01-{day:02} 12:00:00", "ingest_date": f"2024-01-{day:02}", "hour": 12}
    return tuple((row | other)[c] for c in schema.names)


def _states(spark, schema, rows):
    return spark.createDataFrame(rows, _text_schema(schema)).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def test_merge_shuffles_each_row_once_to_compare_and_once_to_write(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "silver")
    stored = [
        _state(SILVER, "a", None, 1, region="Sudeste"),  # without a time: replaced by a later copy
        _state(SILVER, "b", 5, 4, region="Sudeste"),  # newer than the copy that arrives
        _state(SILVER, "c", 5, 2, region="Sudeste", callsign="OLD"),  # a new copy of the same collection wins
        _state(SILVER, None, 5, 3, region="Sudeste"),  # doesn't arrive again
        _state(SILVER, "e", 5, 5, region="Sudeste"),  # arrives unchanged
    ]
    layers.write_clustered(_states(spark, SILVER, stored), table, ("ingest_date",))
    arriving = [("a", None, 6), ("b", 5, 3), ("c", 5, 2), ("d", None, 6), ("e", 5, 5)]
    bronze = _states(spark, BRONZE, [_state(BRONZE, *row, last_contact=1) for row in arriving])

    written, write = [], layers.write_clustered
    monkeypatch.setattr(layers, "write_clustered", lambda df, path, *a, **k: (written.append(path), write(df, path, *a, **k)))
    dates, emptied = layers.merge_into_silver(spark, table, str(tmp_path / "staging"), bronze)
    assert written == [table]
    assert [d.day for d in dates] == [1, 2, 6] and [d.day for d in emptied] == [1]
    layers.drop_partitions(spark, table, emptied)
    got = {(r.icao24, r.time_position, r.callsign, r.ingest_date.day) for r in spark.read.schema(SILVER).parquet(table).collect()}
    assert got == {("a", None, None, 6), ("b", 5, None, 4), ("c", 5, None, 2), (None, 5, None, 3), ("d", None, None, 6), ("e", 5, None, 5)}

    incoming = silver.normalize_states(bronze, keep=("last_contact",))
    joined = plan(layers._merge_by_key(spark.read.schema(SILVER).parquet(table), incoming))
    assert joined.count("\nArguments: hashpartitioning") == 2


def test_merge_compares_only_stored_rows_from_the_times_of_the_batch(spark, tmp_path, monkeypatch):
    table, recurs = str(tmp_path / "silver"), 65_536 * 600
    times = [5, 599, 600, -700, None, recurs + 5]
    stored = [_state(SILVER, "a", time, 1, region="Sudeste") for time in times]
    layers.write_clustered(_states(spark, SILVER, stored), table, ("ingest_date",))
    bronze = _states(spark, BRONZE, [_state(BRONZE, "a", 5, 2, last_contact=5)])

    compared, merge = [], layers._merge_by_key

    def watched(existing, incoming):
        compared.extend(r.time_position for r in existing.collect())
        return merge(existing, incoming)

    monkeypatch.setattr(layers, "_merge_by_key", watched)
    dates, emptied = layers.merge_into_silver(spark, table, str(tmp_path / "staging"), bronze)
    assert sorted(compared) == [5, 599, recurs + 5]
    assert [d.day for d in dates] == [1, 2] and not emptied
    got = {(r.time_position, r.ingest_date.day) for r in spark.read.schema(SILVER).parquet(table).collect()}
    assert got == {(time, 2 if time == 5 else 1) for time in times}


def test_harmonize_legacy(spark, root):
    combined = catalog.harmonize_legacy_bronze(spark, root)
    legacy = spark.read.parquet(table_path(root, "bronze_legacy"))
    assert combined.count() == read_bronze(spark, root).count() + legacy.count()
    assert combined.schema.simpleString() == read_bronze(spark, root).schema.simpleString()
    converted = layers.harmonize_legacy(legacy).collect()
    raw = legacy.collect()
    for r, c in zip(raw, converted):
        if r.time_position is not None and r.time_position == int(r.time_position):
            assert c.time_position == int(r.time_position)
        if r.hour is not None and r.hour.isdigit():
            assert c.hour == int(r.hour)
        if r.ingest_date is not None and c.ingest_date is not None:
            assert c.ingest_date.isoformat() == r.ingest_date
    fails = {r.column_name: r.failed for r in layers.legacy_conversion_failures(legacy).collect()}
    assert set(fails) == {"time_position", "position_source", "ingestion_ts", "ingest_date", "hour"}


def test_check_schema_on_legacy(spark, root):
    rows = {r.column_name: r for r in catalog.check_schema(spark, root).collect()}
    assert rows["time_position"].status == "mistyped" and rows["time_position"].found_type == "double"
    assert rows["hour"].status == "mistyped" and rows["icao24"].status == "ok"
    assert all(r.failed_values == 0 for r in rows.values() if r.status == "ok")
    want = duck(root).execute(
        "SELECT count(*) FILTER (WHERE time_position IS NOT NULL AND (isnan(time_position) OR isinf(time_position)"
        " OR time_position <> floor(time_position))) FROM bronze_legacy"
    ).fetchone()[0]
    assert rows["time_position"].failed_values == want


def test_slicing_written_gold_matches_slice_facts(spark, root, tmp_path):
    out = str(tmp_path / "gold")
    layers.build_gold(spark, table_path(root, "silver_states"), out)
    t = {name: spark.read.parquet(f"{out}/{name}") for name in layers.GOLD_TABLES}
    sliced = gold.slice_fact(t["country_ranking"], t["dim_date"], t["dim_region"])
    want = gold.slice_facts(read_silver(spark, root)).where("fact = 'country_ranking'")
    got = Counter(rows_of_spark(sliced.select("ingest_date", "region", "origin_country", "observations", "distinct_aircraft")))
    assert got == Counter(
        rows_of_spark(want.select("ingest_date", "region", "origin_country", "observations", "distinct_aircraft"))
    )


def test_airborne_filter_reads_a_missing_flag_as_told(spark):
    flags = spark.createDataFrame([(1, True), (2, False), (3, None)], "n int, on_ground boolean")
    assert [r.n for r in silver.filter_airborne(flags).collect()] == [2]
    assert [r.n for r in silver.filter_airborne(flags, null_is_ground=False).collect()] == [2, 3]
