"""Population rasters: tiles exploded to pixels with coordinates and no-data marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def population_pixels(tiles: DataFrame, domains: DataFrame) -> DataFrame:
    """One row per tile element; NULL where it equals the grid's no-data value or is NaN."""
    g = domains.select("grid_id", "lon0", "lat0", "dx", "dy", "nodata")
    t = tiles.select("grid_id", "x_off", "y_off", "width", F.posexplode("vals").alias("pos", "v"))
    j = t.join(g, "grid_id")
    x = F.col("x_off") + F.col("pos") % F.col("width")
    y = F.col("y_off") + F.expr("pos div width")
    bad = F.isnan("v") | (F.col("nodata").isNotNull() & (F.col("v") == F.col("nodata")))
    return j.select(
        "grid_id",
        x.cast("int").alias("x"),
        y.cast("int").alias("y"),
        (F.col("lon0") + x * F.col("dx")).alias("lon"),
        (F.col("lat0") + y * F.col("dy")).alias("lat"),
        F.when(bad, F.lit(None).cast("double")).otherwise(F.col("v")).alias("people"),
    )


def clean_population(pixels: DataFrame) -> DataFrame:
    """Pixels with usable counts: negatives become 0 and 0 is no-data, so keep people > 0."""
    return pixels.where(F.col("people") > 0)
