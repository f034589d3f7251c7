"""Spatial operators: catchment geometry, the point-in-polygon join and manual overrides.

Catchments are read from WKT into a table of ring edges, one row per edge, hash-partitioned by
`cach_id`; polygon measures are then aggregations that need no further shuffle.

Spark has no spatial predicate, so the point-in-polygon join is an equi-join on grid cells. The
grid has several layers, each with cells four times as wide as the layer below, and every polygon
uses the layer that fits its own size. So a very wide polygon covers no more cells than a small one.
Every edge is copied to the cells whose points cast a ray (towards +x) that may cross it: the
cells of its row band from the polygon's left edge up to the edge itself. A point falls in
exactly one cell of every layer in use. After the equi-join each (point, polygon, part) counts its ray crossings and
checks whether the point lies on an edge; an odd count in some part, or a point on an edge, is a
match. The counts are partially aggregated before their shuffle, and no candidate pair is ever
tested by a nested loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import geometry as G
from plume.operators.joins import bounded
from plume.session import checkpoint_root

CATCHMENT_FIELDS = ("cach_id", "subbasin", "setup_name", "gridcode")

# Cell bounds are widened by this fraction of the cell size, so rounding never drops a needed edge.
_CELL_MARGIN = 1e-9

# The cells of a grid layer are this many times as wide as those of the layer below.
_LAYER_FACTOR = 4.0


def catchment_edges(catchments: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ring edge of each catchment, hash-partitioned by `cach_id` into `partitions`
    partitions (by default the session's shuffle partition count).

    Columns: the catchment fields, `part` and `ring` (0-based, ring 0 is the outer ring), `n` (the
    ring's vertex count), the ring origin `ox, oy`, the edge `x1, y1, x2, y2` and `ok`, false when
    the text, the ring (under four points or not closed) or a vertex is bad. A ring too short to
    have an edge still gives one row, with null coordinates and `ok` false.
    """
    text = G.normalized_wkt(F.col("wkt"))
    kind, body = G.wkt_kind(text), G.wkt_body(text)
    # An explicit count: polygon text is small in bytes but costly to parse, so partitions sized
    # by bytes (as adaptive execution would coalesce them) would leave the parsing to few tasks.
    count = partitions or int(catchments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = catchments.repartition(count, "cach_id").select(
        *CATCHMENT_FIELDS,
        G.wkt_well_formed(kind, body).alias("well_formed"),
        F.posexplode_outer(G.part_texts(kind, body)).alias("part", "part_text"),
    )
    # Each vertex is parsed once into a ring's point array; the ring's edges are then built as
    # one array of structs and exploded, so no edge row carries the whole ring with it.
    rings = parts.select(
        *CATCHMENT_FIELDS,
        "well_formed",
        "part",
        F.posexplode_outer(G.ring_texts(F.col("part_text"))).alias("ring", "ring_text"),
    ).withColumn("points", F.transform(G.vertex_texts(F.col("ring_text")), G.vertex_point))
    n = F.size("points")
    first, last = F.get(F.col("points"), 0), F.get(F.col("points"), n - 1)
    segments = F.zip_with(
        F.slice("points", 1, n - 1),
        F.slice("points", 2, n - 1),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
    )
    rings = rings.select(
        *CATCHMENT_FIELDS,
        "well_formed",
        "part",
        "ring",
        n.alias("n"),
        first["x"].alias("ox"),
        first["y"].alias("oy"),
        F.coalesce((n >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"]), F.lit(False)).alias("ring_ok"),
        F.when(n >= 2, segments).alias("segments"),
    )
    edges = rings.select(
        *CATCHMENT_FIELDS,
        "part",
        "ring",
        "n",
        "ox",
        "oy",
        "well_formed",
        "ring_ok",
        F.posexplode_outer("segments").alias("i", "edge"),
    ).select(
        *CATCHMENT_FIELDS,
        "part",
        "ring",
        "n",
        "ox",
        "oy",
        "i",
        F.col("edge.x1").alias("x1"),
        F.col("edge.y1").alias("y1"),
        F.col("edge.x2").alias("x2"),
        F.col("edge.y2").alias("y2"),
        "well_formed",
        "ring_ok",
    )
    coordinates_ok = F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull()
    return edges.withColumn(
        "ok", F.coalesce(F.col("well_formed") & F.col("ring_ok") & coordinates_ok, F.lit(False))
    ).drop("well_formed", "ring_ok")


def polygon_measures(edges: DataFrame) -> DataFrame:
    """Per catchment: parts, holes, vertices, bounding box, planar area and validity.

    Area is each part's outer ring minus its holes (shoelace, direction-free). Measures are null
    for invalid polygons. Both aggregations run on the `cach_id` partitioning of the edges.
    """
    shoelace = G.shoelace_term(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("ox"), F.col("oy"))
    rings = edges.groupBy("cach_id", "part", "ring").agg(
        *[F.first(c).alias(c) for c in CATCHMENT_FIELDS[1:]],
        F.min("ok").alias("ok"),
        F.first("n").alias("n"),
        (F.abs(F.sum(shoelace)) / F.lit(2.0)).alias("ring_area"),
        F.min(F.least("x1", "x2")).alias("min_x"),
        F.min(F.least("y1", "y2")).alias("min_y"),
        F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.max(F.greatest("y1", "y2")).alias("max_y"),
    )
    polygons = rings.groupBy("cach_id").agg(
        *[F.first(c).alias(c) for c in CATCHMENT_FIELDS[1:]],
        F.min("ok").alias("valid"),
        (F.max("part") + 1).cast("int").alias("part_count"),
        F.count_if(F.col("ring") > 0).cast("int").alias("holes"),
        F.sum("n").cast("int").alias("vertices"),
        F.min("min_x").alias("min_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"),
        F.max("max_y").alias("max_y"),
        F.sum(F.when(F.col("ring") == 0, F.col("ring_area")).otherwise(-F.col("ring_area"))).alias("area"),
    )
    valid = F.coalesce(F.col("valid"), F.lit(False))
    measures = ["part_count", "holes", "vertices", "min_x", "min_y", "max_x", "max_y", "area"]
    return polygons.select(
        *CATCHMENT_FIELDS, *[F.when(valid, F.col(m)).alias(m) for m in measures], valid.alias("valid")
    )


def catchment_geometry(catchments: DataFrame) -> DataFrame:
    """Each catchment with its geometry measures and validity, and its WKT for quarantine."""
    measures = polygon_measures(catchment_edges(catchments))
    return measures.join(catchments.select("cach_id", "wkt"), "cach_id")


def extent(polygons: DataFrame) -> Column:
    """The larger side of a polygon's bounding box."""
    return F.greatest(polygons["max_x"] - polygons["min_x"], polygons["max_y"] - polygons["min_y"])


def typical_cell_size(polygons: DataFrame, default: float = 1000.0) -> float:
    """Grid cell size from the data: the approximate median extent of the polygons."""
    value = polygons.filter("valid").select(F.percentile_approx(extent(polygons), 0.5).alias("size")).first()["size"]
    return float(value) if value and value > 0 else default


def grid_layer(width: Column, cell_size: float = 1.0) -> Column:
    """The grid layer whose cells are about `width` wide, where those of layer 0 are `cell_size` wide."""
    ratio = F.greatest(width / F.lit(float(cell_size)), F.lit(1e-6))
    return F.round(F.log(ratio) / F.lit(math.log(_LAYER_FACTOR))).cast("int")


def layer_size(layer: Column, cell_size: float = 1.0) -> Column:
    """Side of the cells of a grid layer."""
    return F.pow(F.lit(_LAYER_FACTOR), layer) * F.lit(float(cell_size))


def used_layers(polygons: DataFrame) -> list[int]:
    """The grid layers in `layer`: a handful, since every layer stands for a range of polygon sizes."""
    return sorted(r["layer"] for r in polygons.select("layer").distinct().collect()) or [0]


def point_cells(points: DataFrame, layers: list[int], cell_size: float = 1.0, x: str = "x", y: str = "y") -> DataFrame:
    """Every point once for each layer, with the cell (layer, cell_x, cell_y) that it falls in."""
    size = layer_size(F.col("layer"), cell_size)
    return points.withColumn("layer", F.explode(F.array(*map(F.lit, layers)))).withColumns(
        {"cell_x": F.floor(F.col(x) / size), "cell_y": F.floor(F.col(y) / size)}
    )


def ray_cells(edges: DataFrame, columns: tuple[str, ...], cell_size: float = 1.0) -> DataFrame:
    """Copy each edge to every grid cell of its layer whose rightward rays may meet it.

    `edges` needs `layer` and `poly_min_x`, the left side of the edge's polygon. The cells are those of
    the edge's row band from the polygon's leftmost column to the edge's rightmost one.
    """
    size = layer_size(F.col("layer"), cell_size)
    margin = size * _CELL_MARGIN
    rows = F.sequence(F.floor((F.least("y1", "y2") - margin) / size), F.floor((F.greatest("y1", "y2") + margin) / size))
    banded = edges.select(*columns, "layer", "poly_min_x", F.explode(rows).alias("cell_y"))
    cells = F.sequence(F.floor((F.col("poly_min_x") - margin) / size), F.floor((F.greatest("x1", "x2") + margin) / size))
    return banded.select("layer", F.explode(cells).alias("cell_x"), "cell_y", *columns)


def edge_cells(edges: DataFrame, polygons: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Edges of valid polygons copied to every grid cell whose rightward rays may meet them.

    `polygons` needs `layer`. Rows (layer, cell_x, cell_y, cach_id, part, x1, y1, x2, y2).
    """
    boxes = polygons.filter("valid").select("cach_id", "layer", F.col("min_x").alias("poly_min_x"))
    usable = edges.join(boxes, "cach_id").select("cach_id", "part", "x1", "y1", "x2", "y2", "layer", "poly_min_x")
    return ray_cells(usable, ("cach_id", "part", "x1", "y1", "x2", "y2"), cell_size)


def locate_points(points: DataFrame, catchments: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Left point-in-polygon join: every point with each catchment containing it, boundary included.

    `points` needs `code`, `x` and `y` (not null); points in no catchment keep null catchment
    fields. The result does not depend on the cell size, only the amount of work does.
    """
    return match_points(points, *stored_polygons(catchments), cell_size)


def stored_polygons(catchments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges and measures of catchments, parsed once and kept in the shared checkpoint folder."""
    checkpoint_root(catchments.sparkSession)
    edges = catchment_edges(catchments).checkpoint(eager=True)
    return edges, polygon_measures(edges).checkpoint(eager=True)


def match_points(points: DataFrame, edges: DataFrame, polygons: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """`locate_points` on parsed polygons; the cells of grid layer 0 are `cell_size` wide."""
    layered = polygons.withColumn("layer", grid_layer(extent(polygons), cell_size))
    keyed = point_cells(points.select("code", "x", "y"), used_layers(layered.filter("valid")), cell_size)
    candidates = keyed.join(edge_cells(edges, layered, cell_size), ["layer", "cell_x", "cell_y"], "left")
    x, y = F.col("x"), F.col("y")
    edge = (F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    # The cell is no grouping key, so the join's partitions may be split where a cell is crowded.
    per_part = candidates.groupBy("code", "x", "y", "cach_id", "part").agg(
        F.max(G.on_edge(*edge, x, y)).alias("on_edge"),
        F.count_if(G.crosses_ray(*edge, x, y)).alias("crossings"),
    )
    inside = F.coalesce(F.col("on_edge") | (F.col("crossings") % 2 == 1), F.lit(False))
    per_point = per_part.groupBy("code", "x", "y").agg(F.collect_set(F.when(inside, F.col("cach_id"))).alias("cach_ids"))
    matches = per_point.select("code", "x", "y", F.explode_outer("cach_ids").alias("cach_id"))
    fields = bounded(polygons.select(*CATCHMENT_FIELDS), store=False)
    return matches.join(fields, "cach_id", "left").select("code", "x", "y", *CATCHMENT_FIELDS)


def override_rows(overrides: DataFrame) -> DataFrame:
    """Usable overrides: codes with exactly one distinct override row.

    A code's rows are all alike exactly when the least and the greatest of them are the same
    row (nulls compared as equal), so one aggregation finds them.
    """
    row = F.struct(*CATCHMENT_FIELDS)
    spans = overrides.groupBy(F.col("outlet_code").alias("code")).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    single = spans.filter(F.col("low").eqNullSafe(F.col("high")))
    return single.select("code", *[F.col(f"low.{c}").alias(c) for c in CATCHMENT_FIELDS])


def conflicting_overrides(overrides: DataFrame) -> DataFrame:
    """Override codes with two or more distinct rows; they are not applied."""
    distinct = overrides.select(F.col("outlet_code").alias("code"), *CATCHMENT_FIELDS).distinct()
    return distinct.groupBy("code").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def apply_overrides(matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace all four catchment fields on every row of an overridden code; never add rows.

    Adds `overridden`. The override table is a short manual list, broadcast under a checked bound.
    """
    usable = override_rows(overrides).select(
        "code", *[F.col(c).alias(f"override_{c}") for c in CATCHMENT_FIELDS], F.lit(True).alias("overridden")
    )
    joined = matches.join(bounded(usable, store=False), "code", "left")
    hit = F.coalesce(F.col("overridden"), F.lit(False))
    return joined.select(
        *[c for c in matches.columns if c not in CATCHMENT_FIELDS],
        *[F.when(hit, F.col(f"override_{c}")).otherwise(F.col(c)).alias(c) for c in CATCHMENT_FIELDS],
        hit.alias("overridden"),
    )
