"""Connected components of graphs given as tables of edges, and address groups built on them.

``connected_components`` alternates two steps until nothing changes: every node
ties its larger neighbours to the smallest node around it, then itself and its
smaller neighbours. Each component ends as a star around its smallest node, after a number of
passes that grows with the logarithm of the longest chain. A busy node is
aggregated (combined before the shuffle) and joined (which adaptive execution splits), never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.workspace import checkpoint_root


def _tie_larger(edges: DataFrame) -> DataFrame:
    around = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest linked node, for every node of ``edges`` (columns ``a`` and ``b``).

    Both columns have the same type, of any kind that sorts. Edges with a null end, or from a node to itself, are
    left out; a node without other edges is not returned. Each pass is checkpointed to shared storage.
    """
    checkpoint_root(edges.sparkSession)
    now = (
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        now = _tie_smaller(_tie_larger(now)).distinct().checkpoint()
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b").distinct())


def callsign_address_groups(silver: DataFrame) -> DataFrame:
    """Per address: its group (smallest linked address), group size and callsigns in the group.

    Silver is read once. An address is linked to the smallest address of each of its callsigns, which joins
    the same groups as linking all pairs.
    """
    checkpoint_root(silver.sparkSession)
    pairs = silver.where(F.col("icao24").isNotNull()).select("icao24", F.nullif("callsign", F.lit("")).alias("callsign"))
    pairs = pairs.distinct().checkpoint()
    called = pairs.where("callsign is not null")
    firsts = called.groupBy("callsign").agg(F.min("icao24").alias("first"))
    links = called.join(firsts, "callsign").select(F.col("icao24").alias("a"), F.col("first").alias("b"))
    components = connected_components(links)
    labels = (
        pairs.select("icao24")
        .distinct()
        .join(components, F.col("icao24") == F.col("node"), "left")
        .select("icao24", F.coalesce("component", "icao24").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    # A callsign lies in one group, so counting callsigns by the group of their first address is enough.
    callsigns = (
        firsts.join(labels, F.col("first") == F.col("icao24")).groupBy("group_id").agg(F.count(F.lit(1)).alias("callsigns"))
    )
    return (
        labels.join(sizes, "group_id")
        .join(callsigns, "group_id", "left")
        .select(
            "icao24", "group_id", "group_size", F.coalesce("callsigns", F.lit(0)).cast("bigint").alias("callsigns")
        )
    )
