"""Rules on stored gold tables: none fails on what the library builds, and each planted defect is counted."""

from pyspark.sql import functions as F

from flightlake import catalog
from flightlake.operators import gold, quality
from flightlake.sources.tables import read_silver
from tests.conftest import data_dir


def failures(report):
    return {(r.rule, r.table_name): r.failed for r in report.collect() if r.failed}


def test_built_tables_pass(spark, sf_mid):
    report = catalog.validate_gold(spark, sf_mid)
    assert report.count() == 27
    assert {rule for rule, _ in failures(report)} <= {"not_null"}  # a country can be unknown


def test_planted_defects_are_counted(spark):
    silver = read_silver(spark, f"{data_dir()}/sf0.001").where("origin_country is not null")
    hourly = gold.hourly_traffic(silver)
    tables = {
        "hourly_traffic": hourly.withColumn("hour", F.col("hour") + 24),
        "region_density": hourly.select("region", "ingest_date", "hour", "observations", "distinct_aircraft", "avg_altitude_m"),
        "country_ranking": gold.country_ranking(silver).withColumn("distinct_aircraft", F.col("observations") + 1),
        "dim_date": gold.dim_date(silver).withColumn("day_of_week", F.lit("x")),
        "dim_region": gold.dim_region(silver).union(gold.dim_region(silver)),
    }
    n, rows = silver.count(), hourly.count()
    found = failures(quality.validate_gold(tables, n + 5))
    assert found == {
        ("range", "hourly_traffic"): rows,
        ("counts", "country_ranking"): gold.country_ranking(silver).count(),
        ("schema", "dim_date"): 1,
        ("unique", "dim_region"): gold.dim_region(silver).count(),
        **{("total", name): 5 for name in ("hourly_traffic", "region_density", "country_ranking")},
    }
