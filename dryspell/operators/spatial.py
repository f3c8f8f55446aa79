"""Polygon covers on regular grids, computed as scanline joins.

No geometry library is used. Vertices are moved to grid units, where cell
(i, j) is the half-open square [i, i+1) x [j, j+1). Centre cover pairs the
sorted edge crossings of each cell-row centre line (even-odd rule, so holes,
islands and multi-part zones need no special case). Touched cover adds every
cell that an edge passes through: a cell meeting a zone either has an edge
inside it or lies wholly inside, where its centre is covered.

Results are kept as row spans (zone, j, i_from, i_to) until cells are needed;
the work is an explode of edges to the rows they cross and a window per zone
and row, so it partitions by zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRID_COLS = ["west", "south", "sx", "sy", "ncols", "nrows"]


def fine_grids(domains: DataFrame, factor: int = 10) -> DataFrame:
    """Fine probability grid of each ensemble grid, as the products georeference it.

    ``factor`` times the cells per axis; the step spans first to last coarse
    centre, and the first centre is used as the corner (half a fine cell off).
    """
    d = domains.where(F.col("kind") == "ensemble")
    mx = F.col("nx") * factor
    my = F.col("ny") * factor
    fdx = F.when(F.col("nx") > 1, (F.col("nx") - 1) * F.col("dx") / (mx - 1)).otherwise(F.col("dx") / factor)
    fdy = F.when(F.col("ny") > 1, (F.col("ny") - 1) * F.col("dy") / (my - 1)).otherwise(F.col("dy") / factor)
    return d.select(
        "grid_id",
        "country",
        F.col("lon0").alias("west"),
        F.col("lat0").alias("south"),
        fdx.alias("fdx"),
        fdy.alias("fdy"),
        mx.cast("int").alias("mx"),
        my.cast("int").alias("my"),
        "nx",
        "ny",
    )


def as_cover_grid(fine: DataFrame) -> DataFrame:
    """Fine grid in the generic (west, south, sx, sy, ncols, nrows) form."""
    return fine.select(
        "country", "grid_id", "west", "south",
        F.col("fdx").alias("sx"), F.col("fdy").alias("sy"),
        F.col("mx").alias("ncols"), F.col("my").alias("nrows"),
    )


def pixel_grids(domains: DataFrame, kind: str = "population") -> DataFrame:
    """Grids whose (lon0, lat0) is a cell centre: the corner is half a cell south-west."""
    return domains.where(F.col("kind") == kind).select(
        "country", "grid_id",
        (F.col("lon0") - F.col("dx") / 2).alias("west"),
        (F.col("lat0") - F.col("dy") / 2).alias("south"),
        F.col("dx").alias("sx"), F.col("dy").alias("sy"),
        F.col("nx").alias("ncols"), F.col("ny").alias("nrows"),
    )


def _edges(zones: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """Polygon edges in grid units, one row per edge."""
    rings = zones.select(
        "country", *key, F.explode(F.flatten("geometry")).alias("ring")
    ).where(F.size("ring") >= 2)
    edges = rings.select(
        "country", *key,
        F.explode(
            F.expr(
                "transform(sequence(0, size(ring) - 2), k -> struct(ring[k][0] as x1, ring[k][1] as y1,"
                " ring[k + 1][0] as x2, ring[k + 1][1] as y2))"
            )
        ).alias("e"),
    )
    g = grids.select("country", *GRID_COLS)
    return edges.join(g, "country").select(
        "country", *key, "ncols", "nrows",
        ((F.col("e.x1") - F.col("west")) / F.col("sx")).alias("u1"),
        ((F.col("e.y1") - F.col("south")) / F.col("sy")).alias("v1"),
        ((F.col("e.x2") - F.col("west")) / F.col("sx")).alias("u2"),
        ((F.col("e.y2") - F.col("south")) / F.col("sy")).alias("v2"),
    )


def centre_spans(zones: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """Row spans (j, i_from, i_to) of cells whose centre is inside the zone."""
    e = _edges(zones, grids, key).where(F.col("v1") != F.col("v2"))
    vmin = F.least("v1", "v2")
    vmax = F.greatest("v1", "v2")
    e = e.withColumn("j0", F.greatest(F.ceil(vmin - 0.5), F.lit(0)).cast("int")).withColumn(
        "j1", F.least(F.ceil(vmax - 0.5) - 1, F.col("nrows") - 1).cast("int")
    ).where(F.col("j0") <= F.col("j1"))
    rows = e.select(
        "country", *key, "ncols", "u1", "v1", "u2", "v2", F.explode(F.sequence("j0", "j1")).alias("j")
    )
    cross = rows.select(
        "country", *key, "ncols", "j",
        (F.col("u1") + (F.col("j") + 0.5 - F.col("v1")) * (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))).alias("u"),
    )
    w = Window.partitionBy("country", *key, "j").orderBy("u")
    paired = cross.withColumn("pair", F.floor((F.row_number().over(w) - 1) / 2))
    spans = paired.groupBy("country", *key, "j", "pair").agg(
        F.min("u").alias("ua"), F.max("u").alias("ub"), F.count(F.lit(1)).alias("n"), F.first("ncols").alias("ncols")
    ).where(F.col("n") == 2)
    return spans.select(
        "country", *key, "j",
        F.greatest(F.ceil(F.col("ua") - 0.5), F.lit(0)).cast("int").alias("i_from"),
        F.least(F.ceil(F.col("ub") - 0.5) - 1, F.col("ncols") - 1).cast("int").alias("i_to"),
    ).where(F.col("i_from") <= F.col("i_to"))


def edge_spans(zones: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """Row spans of the cells each edge passes through (its own row band clip)."""
    e = _edges(zones, grids, key)
    vmin = F.least("v1", "v2")
    vmax = F.greatest("v1", "v2")
    e = e.withColumn("vmin", vmin).withColumn("vmax", vmax).withColumn(
        "j0", F.greatest(F.floor("vmin"), F.lit(0)).cast("int")
    ).withColumn("j1", F.least(F.floor("vmax"), F.col("nrows") - 1).cast("int")).where(
        (F.col("j0") <= F.col("j1")) & (F.col("vmax") >= 0)
    )
    rows = e.select("*", F.explode(F.sequence("j0", "j1")).alias("j"))
    va = F.greatest(F.col("vmin"), F.col("j").cast("double"))
    vb = F.least(F.col("vmax"), (F.col("j") + 1).cast("double"))
    slope = (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))
    flat = F.col("v1") == F.col("v2")
    ua = F.when(flat, F.least("u1", "u2")).otherwise(F.col("u1") + (va - F.col("v1")) * slope)
    ub = F.when(flat, F.greatest("u1", "u2")).otherwise(F.col("u1") + (vb - F.col("v1")) * slope)
    spans = rows.select(
        "country", *key, "j", "ncols", F.least(ua, ub).alias("lo"), F.greatest(ua, ub).alias("hi")
    )
    return spans.select(
        "country", *key, "j",
        F.greatest(F.floor("lo"), F.lit(0)).cast("int").alias("i_from"),
        F.least(F.floor("hi"), F.col("ncols") - 1).cast("int").alias("i_to"),
    ).where((F.col("i_from") <= F.col("i_to")) & (F.col("hi") >= 0))


def spans_to_cells(spans: DataFrame, key: list[str]) -> DataFrame:
    return spans.select(
        "country", *key, F.explode(F.sequence("i_from", "i_to")).alias("i"), "j"
    )


def cover_centre(zones: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """(country, *key, i, j) for cells whose centre is inside the zone."""
    return spans_to_cells(centre_spans(zones, grids, key), key).distinct()


def cover_touched(zones: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """(country, *key, i, j) for every cell sharing a point with the zone."""
    spans = centre_spans(zones, grids, key).unionByName(edge_spans(zones, grids, key))
    return spans_to_cells(spans, key).distinct()


def cells_in_box(cells: DataFrame, boxes: DataFrame, on: list[str], wrap: bool = False) -> DataFrame:
    """Cells whose (lon, lat) lies inside a box, inclusive.

    With ``wrap`` the longitudes and bounds are compared modulo 360 and a box
    whose east is below its west covers both sides of the antimeridian. The
    join is an equi-join on ``on`` (country) plus a range condition, so each
    country's cells only meet that country's boxes.
    """
    j = cells.join(boxes, on)
    lat_ok = (F.col("lat") >= F.col("south")) & (F.col("lat") <= F.col("north"))
    if not wrap:
        lon_ok = (F.col("lon") >= F.col("west")) & (F.col("lon") <= F.col("east"))
    else:
        lon = F.pmod(F.col("lon"), F.lit(360.0))
        w = F.pmod(F.col("west"), F.lit(360.0))
        e = F.pmod(F.col("east"), F.lit(360.0))
        lon_ok = F.when(e < w, (lon >= w) | (lon <= e)).otherwise((lon >= w) & (lon <= e))
    return j.where(lat_ok & lon_ok)
