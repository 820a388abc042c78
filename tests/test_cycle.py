"""The hourly run and the refresh by one batch end where a full rebuild does."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake.operators import gold
from flightlake.operators.silver import silver_from_bronze
from flightlake.plans import cycle, layers
from flightlake.schemas import SILVER, SILVER_COLUMNS
from flightlake.sources.tables import read_bronze, read_payloads
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def root():
    return f"{data_dir()}/odd"


def _rows(df):
    return Counter(rows_of_spark(df))


def test_refresh_equals_rebuild(spark, root, tmp_path):
    store, bronze = str(tmp_path / "store"), read_bronze(spark, root)
    cutoff = F.lit("2025-06-20 00:00:00").cast("timestamp")
    first, second = bronze.where(F.col("ingestion_ts") <= cutoff), bronze.where(F.col("ingestion_ts") > cutoff)
    cycle.build_store(spark, store, first)
    changes = cycle.refresh_store(spark, store, str(tmp_path / "staging"), second)

    silver = silver_from_bronze(bronze)
    assert _rows(spark.read.schema(SILVER).parquet(f"{store}/silver").select(*SILVER_COLUMNS)) == _rows(silver)
    for name in layers.GOLD_TABLES:
        want = getattr(gold, name)(silver)
        assert _rows(spark.read.parquet(f"{store}/gold/{name}").select(*want.columns)) == _rows(want), name

    grain = len(gold.HOURLY_GRAIN)
    old, new = ({r[:grain]: r for r in rows_of_spark(gold.hourly_traffic(s))} for s in (silver_from_bronze(first), silver))
    want = {
        (*k, "added" if k not in old else "removed" if k not in new else "changed", *(t[k][grain] if k in t else None for t in (old, new)))
        for k in old.keys() | new.keys()
        if old.get(k) != new.get(k)
    }
    assert set(rows_of_spark(changes)) == want and want
    assert cycle.refresh_store(spark, store, str(tmp_path / "again"), second).count() == 0


@pytest.mark.parametrize("broken_step", ["_write_facts", "_changes", "_write_dimensions"])
def test_broken_refresh_is_finished_by_the_next(spark, root, tmp_path, monkeypatch, broken_step):
    store, bronze = str(tmp_path / "store"), read_bronze(spark, root)
    cutoff = F.lit("2025-06-29 00:00:00").cast("timestamp")
    first, second = bronze.where(F.col("ingestion_ts") <= cutoff), bronze.where(F.col("ingestion_ts") > cutoff)
    cycle.build_store(spark, store, first)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, broken_step, stop)
        cycle.refresh_store(spark, store, str(tmp_path / "broken"), second)
    cycle.refresh_store(spark, store, str(tmp_path / "next"), second)
    silver = silver_from_bronze(bronze)
    for name in layers.GOLD_TABLES:
        want = getattr(gold, name)(silver)
        assert _rows(spark.read.parquet(f"{store}/gold/{name}").select(*want.columns)) == _rows(want), name
    assert not cycle._planned_dates(spark, store)
