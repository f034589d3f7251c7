"""Map layers: catchment polygons with attributes as GeoJSON files that map tools open directly."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import geometry as G
from plume.session import checkpoint_root

# LKS94 / Lithuania TM, the coordinate system of the study's polygons.
COORDINATE_SYSTEM = "EPSG:3346"

FEATURES_PER_FILE = 50_000


def polygon_coordinates(wkt: Column) -> Column:
    """The positions of a POLYGON or MULTIPOLYGON text, by part, ring and vertex, each as [x, y]."""
    text = G.normalized_wkt(wkt)

    def position(vertex: Column) -> Column:
        point = G.vertex_point(vertex)
        return F.array(point["x"], point["y"])

    def ring(text: Column) -> Column:
        return F.transform(G.vertex_texts(text), position)

    return F.transform(G.part_texts(G.wkt_kind(text), G.wkt_body(text)), lambda part: F.transform(G.ring_texts(part), ring))


def _collection(batches: Iterator[pd.DataFrame], name: str, authority: str, code: str) -> Iterator[pd.DataFrame]:
    """The lines of one file: an opening, the features with commas between them, and an end."""
    system = {"type": "name", "properties": {"name": f"urn:ogc:def:crs:{authority}::{code}"}}
    opening = f'{{"type":"FeatureCollection","name":{json.dumps(name)},"crs":{json.dumps(system)},"features":['
    yield pd.DataFrame({"value": [opening]})
    comma = ""
    for batch in batches:
        if len(batch):
            lines = "," + batch["value"]
            lines.iloc[0] = comma + batch["value"].iloc[0]
            comma = ","
            yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": ["]}"]})


def write_map_layer(
    polygons: DataFrame, path: str, name: str, coordinate_system: str = COORDINATE_SYSTEM, per_file: int = FEATURES_PER_FILE
) -> None:
    """Write polygons with valid `wkt` as a GeoJSON layer under `path`, which must not exist yet.

    All other columns become attributes, nulls included. Every file is a feature collection of its own that names
    the coordinate system, and holds about `per_file` features; without polygons there is one empty collection.
    Map tools tell the format by the content, since Spark names text files `.txt`.
    """
    checkpoint_root(polygons.sparkSession)
    attributes = F.struct(*(F.col(f"`{c}`") for c in polygons.columns if c != "wkt"))
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), polygon_coordinates(F.col("wkt")).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), attributes.alias("properties"), geometry.alias("geometry"))
    features = polygons.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).checkpoint(eager=True)
    files = max(1, -(-features.count() // per_file))
    authority, code = coordinate_system.split(":")
    lines = features.repartition(files).mapInPandas(lambda batches: _collection(batches, name, authority, code), "value string")
    lines.write.mode("errorifexists").text(path)
