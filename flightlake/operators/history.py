"""The hourly traffic report as it stood at any earlier time, from the collections that revised it.

Silver keeps the latest collected copy of each position, so a copy counts in the report from its own collection
until the next collection of the same position. Versions follow from these intervals alone: what starts and what
ends at each time is added up per report row, without building silver anew for any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.columns import mean_of_units, whole_units
from flightlake.operators.gold import HOURLY_GRAIN
from flightlake.operators.silver import DEDUP_KEYS, dedup_latest, filter_positioned, normalize_states
from flightlake.schemas import REGION_BOXES


def silver_copies(bronze: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """Every row that silver ever held, with ``valid_from`` and ``valid_to`` (null while it stands)."""
    rows = normalize_states(filter_positioned(bronze), boxes, keep=("last_contact",))
    copies = dedup_latest(rows, (*DEDUP_KEYS, "ingestion_ts"))
    next_copy = F.lead("ingestion_ts").over(Window.partitionBy(*DEDUP_KEYS).orderBy("ingestion_ts"))
    return copies.select("*", F.col("ingestion_ts").alias("valid_from"), next_copy.alias("valid_to"))


def traffic_revisions(bronze: DataFrame, boxes=REGION_BOXES) -> DataFrame:
    """One row for each version of each row of the hourly traffic report.

    A version is valid from ``valid_from`` until before ``valid_to``. The versions valid at a time are the report as of
    that time, and those without ``valid_to`` are the current one.
    """
    flying, at = ~F.col("on_ground"), "valid_from"
    altitude, speed = (F.when(flying, whole_units(c, n)) for c, n in (("altitude_m", 100), ("speed_kmh", 10)))
    measures = {
        "observations": F.lit(1),
        "airborne": flying.cast("int"),
        "grounded": F.col("on_ground").cast("int"),
        "altitudes": altitude.isNotNull().cast("int"),
        "altitude_sum": altitude,
        "speeds": speed.isNotNull().cast("int"),
        "speed_sum": speed,
    }
    # A copy adds its measures when it appears and takes them back when it is superseded.
    ends = (F.struct(F.col(c).alias(at), F.lit(sign).alias("sign")) for c, sign in (("valid_from", 1), ("valid_to", -1)))
    measured = [c.alias(n) for n, c in measures.items()]
    copies = silver_copies(bronze, boxes).select(*HOURLY_GRAIN, "icao24", *measured, F.array(*ends).alias("ends"))
    events = copies.select(*HOURLY_GRAIN, "icao24", *measures, F.inline("ends")).where(F.col(at).isNotNull())
    sums = [F.sum(F.col(n) * F.col("sign")).alias(n) for n in measures]
    by_aircraft = events.groupBy(*HOURLY_GRAIN, "icao24", at).agg(*sums)

    # An aircraft counts from its first copy in the row to the end of its last.
    over = Window.partitionBy(*HOURLY_GRAIN, "icao24").orderBy(at)
    present = F.sum("observations").over(over.rowsBetween(Window.unboundedPreceding, 0))
    by_aircraft = by_aircraft.withColumn("present", ((present > 0) & F.col("icao24").isNotNull()).cast("int"))
    change = F.col("present") - F.lag("present", 1, 0).over(over)
    changes = by_aircraft.withColumn("distinct_aircraft", change).groupBy(*HOURLY_GRAIN, at)
    changes = changes.agg(*(F.sum(n).alias(n) for n in (*measures, "distinct_aircraft")))

    track = Window.partitionBy(*HOURLY_GRAIN).orderBy(at)
    so_far = track.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(*HOURLY_GRAIN, at, *(F.sum(n).over(so_far).alias(n) for n in (*measures, "distinct_aircraft")))
    values = totals.select(
        *HOURLY_GRAIN,
        at,
        "observations",
        "distinct_aircraft",
        "airborne",
        "grounded",
        mean_of_units(F.col("altitude_sum"), F.nullif("altitudes", F.lit(0)), 100, 1).alias("avg_altitude_m"),
        mean_of_units(F.col("speed_sum"), F.nullif("speeds", F.lit(0)), 10, 10).alias("avg_speed_kmh"),
    )
    row = F.struct(*values.columns[len(HOURLY_GRAIN) + 1 :])
    revised = values.withColumn("before", F.lag(row).over(track)).where(~row.eqNullSafe(F.col("before")))
    versions = revised.withColumn("valid_to", F.lead(at).over(track)).where("observations > 0")
    return versions.select(*HOURLY_GRAIN, at, "valid_to", *values.columns[len(HOURLY_GRAIN) + 1 :])
