"""Traffic by area, with boundaries of any shape read from GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.schemas import FALLBACK_REGION

_FEATURES = "features array<struct<properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>"
_RINGS = "array<array<array<double>>>"


def read_areas(spark: SparkSession, path: str, name: str = "name") -> DataFrame:
    """``area`` and ``edges`` of every polygon or multipolygon in GeoJSON feature collections.

    ``name`` is the property that names an area. Holes and further parts are edges like all others: a point is inside
    if a line from it crosses an odd number of them.
    """
    shape = F.col("feature.geometry")
    parts = F.when(shape["type"] == "Polygon", F.array(F.from_json(shape["coordinates"], _RINGS))).when(
        shape["type"] == "MultiPolygon", F.from_json(shape["coordinates"], f"array<{_RINGS}>")
    )

    def ring_edges(ring: Column) -> Column:
        ends = F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0)))
        pairs = F.arrays_zip(F.slice(ring, 1, F.size(ends)).alias("a"), ends.alias("b"))
        return F.transform(
            pairs,
            lambda p: F.struct(
                p["a"][0].alias("x1"), p["a"][1].alias("y1"), p["b"][0].alias("x2"), p["b"][1].alias("y2")
            ),
        )

    documents = spark.read.text(path, wholetext=True)
    features = documents.select(F.explode(F.from_json("value", _FEATURES)["features"]).alias("feature"))
    return features.select(
        F.col("feature.properties")[name].alias("area"),
        F.flatten(F.transform(F.flatten(parts), ring_edges)).alias("edges"),
    ).where(F.size("edges") > 0)


def _contains(edges: Column, x: Column, y: Column) -> Column:
    """Whether the point lies inside the edges or on one of them."""

    def side(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])

    def on_edge(e: Column) -> Column:
        in_box = x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(
            F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
        )
        return in_box & (F.abs(side(e)) < 1e-12)

    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & ((e["y2"] > e["y1"]) == (side(e) > 0))

    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def area_cells(areas: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """For each cell of a grid the areas that may reach into it, by name, with the edges that matter there.

    Points look east, so edges above, below and west of a cell don't matter.
    """

    def reach(low: str, high: str) -> Column:
        both = F.concat(f"edges.{low}", f"edges.{high}")
        return F.explode(F.sequence(F.floor(F.array_min(both) / cell_deg), F.floor(F.array_max(both) / cell_deg)))

    cells = areas.withColumn("cell_x", reach("x1", "x2")).withColumn("cell_y", reach("y1", "y2"))
    west, south = F.col("cell_x") * cell_deg, F.col("cell_y") * cell_deg
    near = F.filter(
        "edges",
        lambda e: (F.greatest(e["x1"], e["x2"]) >= west)
        & (F.greatest(e["y1"], e["y2"]) >= south)
        & (F.least(e["y1"], e["y2"]) <= south + cell_deg),
    )
    there = cells.select("cell_x", "cell_y", F.struct("area", near.alias("edges")).alias("found"))
    return there.where(F.size("found.edges") > 0).groupBy("cell_x", "cell_y").agg(F.sort_array(F.collect_list("found")).alias("found"))


def area_traffic(silver: DataFrame, areas: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Observations and distinct aircraft per area and date.

    A position in several areas, as on a shared edge, counts for the name that sorts first; one in none,
    or with a NaN coordinate, for the fallback label. Positions meet only the areas of their cell.
    """
    x, y = F.col("longitude"), F.col("latitude")
    placed = silver.select("icao24", "ingest_date", "longitude", "latitude").withColumns(
        {"cell_x": F.floor(F.nanvl(x, F.lit(None)) / cell_deg), "cell_y": F.floor(F.nanvl(y, F.lit(None)) / cell_deg)}
    )
    inside = F.filter("found", lambda area: _contains(area["edges"], x, y))
    found = placed.join(area_cells(areas, cell_deg), ["cell_x", "cell_y"], "left").select(
        "icao24", "ingest_date", F.coalesce(F.get(inside, F.lit(0))["area"], F.lit(FALLBACK_REGION)).alias("area")
    )
    return found.groupBy("area", "ingest_date").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("icao24").alias("distinct_aircraft")
    )
