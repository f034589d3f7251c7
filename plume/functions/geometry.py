"""Planar geometry as row-level Spark columns.

Polygons are handled as rows of ring edges rather than as nested arrays: WKT text is split into
parts, rings and vertex texts, and `explode` turns each ring into one row per edge. Every test
below is a plain column expression over one edge row, so it compiles with whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate: a decimal number with an optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters allowed in the coordinate body of a POLYGON or MULTIPOLYGON text.
_BODY_CHARS = r"^[0-9eE+\-., ()]*$"


def normalized_wkt(wkt: Column) -> Column:
    """WKT with every run of white space turned into one space and the ends trimmed."""
    return F.trim(F.regexp_replace(wkt, r"\s+", " "))


def wkt_kind(text: Column) -> Column:
    return F.upper(F.regexp_extract(text, r"^([A-Za-z]+)", 1))


def wkt_body(text: Column) -> Column:
    """Everything inside the outermost parentheses."""
    return F.regexp_extract(text, r"^[A-Za-z]+ ?\((.*)\)$", 1)


def wkt_well_formed(kind: Column, body: Column) -> Column:
    """Shape checks on the text: known kind, balanced parentheses, nesting depth that fits the kind."""
    opens = F.length(body) - F.length(F.regexp_replace(body, r"\(", ""))
    closes = F.length(body) - F.length(F.regexp_replace(body, r"\)", ""))
    return (
        (body != "")
        & body.rlike(_BODY_CHARS)
        & (opens == closes)
        & (
            ((kind == "POLYGON") & body.rlike(r"^\( ?[^()]") & body.rlike(r"[^()] ?\)$"))
            | ((kind == "MULTIPOLYGON") & body.rlike(r"^\( ?\( ?[^()]") & body.rlike(r"[^()] ?\) ?\)$"))
        )
    )


def part_texts(kind: Column, body: Column) -> Column:
    """Text of each polygon part: a POLYGON is one part, a MULTIPOLYGON splits at `)),((`."""
    return F.when(kind == "POLYGON", F.array(body)).otherwise(F.split(body, r"\) ?\) ?, ?\( ?\("))


def ring_texts(part_text: Column) -> Column:
    """Text of each ring of a part, parentheses still attached at the ends."""
    return F.split(part_text, r"\) ?, ?\(")


def vertex_texts(ring_text: Column) -> Column:
    """The `x y` texts of a ring's vertices."""
    return F.split(F.regexp_replace(ring_text, r"^[( ]+|[) ]+$", ""), r" ?, ?")


def vertex_point(vertex_text: Column) -> Column:
    """The `x y` text of one vertex as struct(x, y); both null unless it is exactly two numbers."""
    tokens = F.split(F.trim(vertex_text), " ")
    ok = (F.size(tokens) == 2) & F.get(tokens, 0).rlike(NUMBER) & F.get(tokens, 1).rlike(NUMBER)
    return F.struct(
        F.when(ok, F.get(tokens, 0).cast("double")).alias("x"), F.when(ok, F.get(tokens, 1).cast("double")).alias("y")
    )


def shoelace_term(x1: Column, y1: Column, x2: Column, y2: Column, ox: Column, oy: Column) -> Column:
    """One edge's term of twice the signed ring area, relative to the ring origin (exact for whole metres)."""
    return (x1 - ox) * (y2 - oy) - (x2 - ox) * (y1 - oy)


def _cross(x1: Column, y1: Column, x2: Column, y2: Column, x: Column, y: Column) -> Column:
    # Twice the signed area of (edge start, edge end, point); zero when the point is on the edge's line.
    return (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)


def on_edge(x1: Column, y1: Column, x2: Column, y2: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on the closed segment (x1, y1)-(x2, y2)."""
    return (
        (_cross(x1, y1, x2, y2, x, y) == 0)
        & (x >= F.least(x1, x2))
        & (x <= F.greatest(x1, x2))
        & (y >= F.least(y1, y2))
        & (y <= F.greatest(y1, y2))
    )


def crosses_ray(x1: Column, y1: Column, x2: Column, y2: Column, x: Column, y: Column) -> Column:
    """True when the edge crosses the horizontal ray from (x, y) towards +x.

    An edge counts only when its ends lie on different sides of y (one above, one at or below),
    which counts a vertex on the ray once. The side test is a cross product, not a division.
    """
    straddles = (y1 > y) != (y2 > y)
    d = _cross(x1, y1, x2, y2, x, y)
    rising = y2 > y1
    return straddles & ((rising & (d > 0)) | (~rising & (d < 0)))
