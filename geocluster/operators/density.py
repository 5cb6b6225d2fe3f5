"""Hotspots by density: as many as the photos form, of any shape, with stray photos left out.

A photo is dense if enough photos lie within a radius of it. Dense photos
within the radius of each other belong to one hotspot, and so do chains of them.

The work is done on grid cells in which all photos lie within the radius of
each other. A cell with enough photos is dense as a whole, whatever it holds,
and needs no distances; only places in emptier cells are compared with those
around them. Dense cells are then linked to their neighbours: most by the
outermost places of either, the rest by comparing places near the
other cell. So one crowded spot costs no more than its distinct places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.functions.cells import CellGrid
from geocluster.functions.distance import geo_distance_m
from geocluster.operators.components import connected_components, sent_if_small, store
from geocluster.session import spread

# Directions in which a cell's outermost places are taken: weights of latitude and longitude.
DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1), (2, 1), (2, -1), (-2, 1), (-2, -1)]


def _distance(a: Column, b: Column) -> Column:
    return geo_distance_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _within(a: Column, b: Column, grid: CellGrid, radius_m: float) -> Column:
    """Whether two places lie within the radius; most pairs fail on their latitudes alone."""
    return (F.abs(a["latitude"] - b["latitude"]) <= grid.reach) & (_distance(a, b) <= radius_m)


def _place() -> Column:
    return F.struct("latitude", "longitude")


def _cells_near_place(grid: CellGrid) -> Column:
    return F.explode(grid.cells_near(F.col("latitude"), F.col("latitude"), F.col("longitude"), F.col("longitude")))


def _gap(low: Column, high: Column, value: Column) -> Column:
    """How far ``value`` lies outside a range."""
    return F.greatest(low - value, value - high, F.lit(0.0))


def _near_box(place: Column, box: Column, grid: CellGrid) -> Column:
    """False only if every point of the box is farther from the place than the radius."""
    widest = F.least(F.greatest(F.abs(place["latitude"]), F.abs(box["south"]), F.abs(box["north"])), F.lit(90.0))
    x = _gap(box["west"], box["east"], place["longitude"]) * F.cos(F.radians(widest))
    y = _gap(box["south"], box["north"], place["latitude"])
    return x * x + y * y <= grid.reach * grid.reach


def _linked_cells(dense: DataFrame, grid: CellGrid, radius_m: float) -> DataFrame:
    """Links (a, b) that connect all cells whose ``dense`` places (cell, latitude, longitude) lie within the radius of each other."""
    outermost = F.array_distinct(F.array(*[F.max_by(_place(), F.col("latitude") * y + F.col("longitude") * x) for y, x in DIRECTIONS]))
    box = F.struct(F.min("latitude").alias("south"), F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east"))
    cells = store(dense.groupBy("cell").agg(outermost.alias("outermost"), box.alias("box")), "dense_cells")
    around = cells.select(F.col("cell").alias("a"), F.col("outermost").alias("of_a"), F.col("box").alias("box_a"), F.explode(grid.cells_near(*[F.col(f"box.{c}") for c in ("south", "north", "west", "east")])).alias("b"))
    pairs = around.where("a < b").join(cells.toDF("b", "of_b", "box_b"), "b")
    linked = F.exists("of_a", lambda p: F.exists("of_b", lambda q: _distance(p, q) <= radius_m))
    pairs = store(pairs.select("a", "b", "box_a", "box_b", linked.alias("linked")), "cell_pairs")

    # Pairs that are still apart: is any place of one near any of the other?
    links = pairs.where("linked").select("a", "b")
    known = store(connected_components(links), "components")
    unsure = pairs.where("not linked")
    for side in ("a", "b"):
        unsure = unsure.join(sent_if_small(known).select(F.col("node").alias(side), F.col("component").alias(f"known_{side}")), side, "left")
    unsure = unsure.where("known_a is null or known_b is null or known_a <> known_b")
    for side, other in (("a", "b"), ("b", "a")):
        places = dense.select(F.col("cell").alias(side), _place().alias(f"place_{side}"))
        unsure = unsure.join(places, side).where(_near_box(F.col(f"place_{side}"), F.col(f"box_{other}"), grid))
    return links.union(unsure.where(_within(F.col("place_a"), F.col("place_b"), grid, radius_m)).select("a", "b").distinct())


def _dense_places(places: DataFrame, grid: CellGrid, radius_m: float, least: int) -> DataFrame:
    """``places`` (cell, latitude, longitude, n) with ``whole``, true where the cell is dense as a whole, and ``dense``."""
    whole = places.groupBy("cell").agg((F.sum("n") >= least).alias("whole"))
    places = spread(store(places.join(sent_if_small(store(whole, "cells")), "cell"), "places"))
    queries = places.where("not whole").select(_place().alias("place"), _cells_near_place(grid).alias("cell"))
    pairs = queries.join(places.select("cell", _place().alias("other"), "n"), "cell").where(_within(F.col("place"), F.col("other"), grid, radius_m))
    found = pairs.groupBy("place").agg(F.sum("n").alias("near")).where(F.col("near") >= least).select("place.latitude", "place.longitude", F.lit(True).alias("found"))
    return places.join(found, ["latitude", "longitude"], "left").withColumn("dense", F.col("whole") | F.col("found").isNotNull()).drop("found")


def density_hotspots(photos: DataFrame, radius_m: float = 500.0, least: int = 50) -> DataFrame:
    """``photos`` with ``dense`` and ``hotspot_id``.

    A row is dense if at least ``least`` rows, itself and repeats included, lie
    within ``radius_m`` of it. Dense rows linked by steps of that length share
    a hotspot. Any other row takes the hotspot of its nearest dense row within
    the radius (ties to the lowest id), or null. Ids count from 0 by most dense
    rows, ties by the southernmost, then westernmost dense row. Latitude and
    longitude must not be null; the names ``dense`` and ``hotspot_id`` must be free.
    """
    grid = CellGrid(radius_m)
    photos = photos.withColumn("_cell", grid.cell(F.col("latitude"), F.col("longitude")))
    places = photos.groupBy(F.col("_cell").alias("cell"), "latitude", "longitude").agg(F.count("*").alias("n"))
    places = spread(store(_dense_places(store(places, "places"), grid, radius_m, least), "dense"))

    dense = places.where("dense")
    components = store(connected_components(_linked_cells(dense, grid, radius_m)), "components")
    cells = dense.groupBy("cell").agg(F.sum("n").alias("n"), F.min(_place()).alias("first"))
    cells = cells.join(components.withColumnRenamed("node", "cell"), "cell", "left").withColumn("component", F.coalesce("component", "cell"))
    cells = store(cells, "dense_cells")
    hotspots = cells.groupBy("component").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "first")) - 1
    hotspots = store(hotspots.select("component", rank.alias("hotspot_id")), "hotspots")
    cells = store(cells.join(sent_if_small(hotspots), "component").select("cell", "hotspot_id"), "cell_hotspots")

    # Rows of cells that are dense as a whole need only their cell's hotspot, the others that of their place.
    whole = places.where("whole").select("cell").distinct().join(cells, "cell").toDF("_cell", "_of_cell")
    located = dense.select("cell", _place().alias("other")).join(sent_if_small(cells), "cell")
    strays = places.where("not dense").select(_place().alias("place"), _cells_near_place(grid).alias("cell")).join(located, "cell")
    strays = strays.where(_within(F.col("place"), F.col("other"), grid, radius_m)).withColumn("distance", _distance(F.col("place"), F.col("other")))
    strays = strays.groupBy("place").agg(F.min(F.struct("distance", "hotspot_id")).alias("nearest"))
    strays = strays.select("place.latitude", "place.longitude", F.lit(False).alias("_dense"), F.col("nearest.hotspot_id").alias("_of_place"))
    own = places.where("dense and not whole").join(sent_if_small(cells), "cell").select("latitude", "longitude", F.lit(True).alias("_dense"), F.col("hotspot_id").alias("_of_place"))
    named = photos.join(sent_if_small(store(whole, "whole_cells")), "_cell", "left")
    named = named.join(sent_if_small(store(own.union(strays), "named_places")), ["latitude", "longitude"], "left")
    hotspot = F.coalesce("_of_cell", "_of_place").alias("hotspot_id")
    return named.select(*[c for c in photos.columns if c != "_cell"], (F.col("_of_cell").isNotNull() | F.coalesce("_dense", F.lit(False))).alias("dense"), hotspot)
