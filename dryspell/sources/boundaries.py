"""Administrative boundaries: clean zones, one per pcode, with closed rings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Close a ring by appending its first vertex when the last one differs.
_CLOSE_RINGS = (
    "transform(geometry, poly -> transform(poly, ring -> "
    "CASE WHEN size(ring) > 0 AND NOT (ring[0] <=> ring[size(ring) - 1]) "
    "THEN concat(ring, array(ring[0])) ELSE ring END))"
)
_HAS_OPEN_RING = (
    "exists(geometry, poly -> exists(poly, ring -> "
    "size(ring) > 0 AND NOT (ring[0] <=> ring[size(ring) - 1])))"
)


def unclosed_features(boundaries: DataFrame) -> DataFrame:
    """Features with at least one ring whose last vertex differs from its first."""
    return boundaries.where(F.expr(_HAS_OPEN_RING)).select(
        "feature_id", "country", "adm_level", "pcode"
    ).distinct()


def clean_zones(boundaries: DataFrame) -> DataFrame:
    """One zone per pcode (smallest ``feature_id``), trimmed name, closed rings.

    Exact repeats collapse in the same grouped aggregate that picks the feature.
    """
    best = boundaries.groupBy("pcode").agg(
        F.min_by(
            F.struct("feature_id", "country", "adm_level", "name", "parent_pcode", "geometry"),
            F.col("feature_id"),
        ).alias("f")
    )
    z = best.select(
        "pcode",
        F.col("f.country").alias("country"),
        F.col("f.adm_level").alias("adm_level"),
        F.trim(F.col("f.name")).alias("name"),
        F.col("f.parent_pcode").alias("parent_pcode"),
        F.col("f.geometry").alias("geometry"),
    ).withColumn("geometry", F.expr(_CLOSE_RINGS))
    return z.withColumn("n_polygons", F.size("geometry").cast("int")).withColumn(
        "n_vertices",
        F.expr("aggregate(geometry, 0, (acc, poly) -> acc + aggregate(poly, 0, (a, r) -> a + size(r)))").cast("int"),
    )


def zone_vertices(zones: DataFrame, key: list[str]) -> DataFrame:
    """Every vertex of every polygon and ring, as (lon, lat) rows."""
    return zones.select(
        *key, F.explode(F.flatten(F.flatten("geometry"))).alias("v")
    ).select(*key, F.col("v")[0].alias("lon"), F.col("v")[1].alias("lat"))


def zone_boxes(zones: DataFrame, key: list[str]) -> DataFrame:
    """Bounding box of each zone's vertices (islands included)."""
    pts = zones.select(*key, F.flatten(F.flatten("geometry")).alias("pts"))
    lon = F.transform("pts", lambda p: p[0])
    lat = F.transform("pts", lambda p: p[1])
    return pts.select(
        *key,
        F.array_min(lon).alias("west"),
        F.array_min(lat).alias("south"),
        F.array_max(lon).alias("east"),
        F.array_max(lat).alias("north"),
    )
