"""Fine probability grids: upsampling, country mask, layers and their derivatives.

The fine grid is ``factor`` x ``factor`` times the coarse one and takes each
value from its nearest coarse cell, so a fine value is fully determined by
(coarse cell, inside-the-outline). The heavy products are therefore built as
a join of a static per-country fine-cell table with per-lead coarse values;
zonal statistics (see ``zonal``) never need the fine rows at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.operators import spatial

LEAD_KEY = ["country", "grid_id", "init_date", "forecast_month"]


def axis_tables(fine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per grid, fine column -> coarse column and fine row -> coarse row."""
    xs = fine.select(
        "country", "grid_id", "west", "fdx", "mx", "nx", F.explode(F.sequence(F.lit(0), F.col("mx") - 1)).alias("xf")
    ).select(
        "country", "grid_id", "xf", "west", "fdx",
        F.expr("cast((2 * xf * (nx - 1) + mx - 1) div (2 * (mx - 1)) as int)").alias("cx"),
    )
    ys = fine.select(
        "country", "grid_id", "south", "fdy", "my", "ny", F.explode(F.sequence(F.lit(0), F.col("my") - 1)).alias("yf")
    ).select(
        "country", "grid_id", "yf", "south", "fdy",
        F.expr("cast((2 * yf * (ny - 1) + my - 1) div (2 * (my - 1)) as int)").alias("cy"),
    )
    return xs, ys


def window_axes(fine: DataFrame, outline_box: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fine columns and rows whose cell interval meets the outline's bounding box."""
    xs, ys = axis_tables(fine)
    b = outline_box.select("country", "west", "south", "east", "north")
    xw = xs.join(b.select("country", F.col("west").alias("bw"), F.col("east").alias("be")), "country").where(
        (F.col("west") + F.col("xf") * F.col("fdx") <= F.col("be"))
        & (F.col("west") + (F.col("xf") + 1) * F.col("fdx") > F.col("bw"))
    ).select("country", "grid_id", "xf", "cx")
    yw = ys.join(b.select("country", F.col("south").alias("bs"), F.col("north").alias("bn")), "country").where(
        (F.col("south") + F.col("yf") * F.col("fdy") <= F.col("bn"))
        & (F.col("south") + (F.col("yf") + 1) * F.col("fdy") > F.col("bs"))
    ).select("country", "grid_id", "yf", "cy")
    return xw, yw


def window_cells(fine: DataFrame, outline_box: DataFrame, outline_centre: DataFrame) -> DataFrame:
    """Static fine cells of each country's cropped raster: (xf, yf, cx, cy, inside).

    ``inside`` marks cells whose centre lies in the country outline; the rest
    are filled with 0 in the masked products.
    """
    xw, yw = window_axes(fine, outline_box)
    cells = xw.join(yw, ["country", "grid_id"])
    oc = outline_centre.select("country", F.col("i").alias("xf"), F.col("j").alias("yf"), F.lit(True).alias("inside"))
    return cells.join(oc, ["country", "xf", "yf"], "left").select(
        "country", "grid_id", "xf", "yf", "cx", "cy", F.coalesce("inside", F.lit(False)).alias("inside")
    )


def coarse_cells(domains: DataFrame) -> DataFrame:
    """Every cell of every ensemble grid."""
    d = domains.where(F.col("kind") == "ensemble")
    return d.select(
        "grid_id", "country", "lon0", "lat0", "dx", "dy",
        F.explode(F.sequence(F.lit(0), F.col("nx") * F.col("ny") - 1)).alias("k"), "nx",
    ).select(
        "grid_id", "country",
        (F.col("k") % F.col("nx")).cast("int").alias("x"),
        F.expr("cast(k div nx as int)").alias("y"),
        (F.col("lon0") + (F.col("k") % F.col("nx")) * F.col("dx")).alias("lon"),
        (F.col("lat0") + F.expr("k div nx") * F.col("dy")).alias("lat"),
    )


def coarse_values(prob: DataFrame, domains: DataFrame) -> DataFrame:
    """Probability of every coarse cell for every forecast lead present; NULL where missing."""
    leads = prob.select("grid_id", "init_date", "forecast_month").distinct()
    cells = coarse_cells(domains).select("grid_id", "country", F.col("x").alias("cx"), F.col("y").alias("cy"))
    full = leads.join(cells, "grid_id")
    p = prob.select("grid_id", "init_date", "forecast_month", F.col("x").alias("cx"), F.col("y").alias("cy"), "probability")
    return full.join(p, ["grid_id", "init_date", "forecast_month", "cx", "cy"], "left")


def upsample_nearest(prob: DataFrame, domains: DataFrame, factor: int = 10) -> DataFrame:
    """Whole fine grid per forecast lead, each fine cell copying its nearest coarse value."""
    fine = spatial.fine_grids(domains, factor)
    xs, ys = axis_tables(fine)
    cells = xs.select("grid_id", "xf", "cx").join(ys.select("grid_id", "yf", "cy"), "grid_id")
    cv = coarse_values(prob, domains)
    return cells.join(cv, ["grid_id", "cx", "cy"]).select(
        "grid_id", "init_date", "forecast_month", "xf", "yf", "probability"
    )


def georeference(domains: DataFrame, factor: int = 10) -> DataFrame:
    fine = spatial.fine_grids(domains, factor)
    return fine.select("grid_id", "west", "south", "fdx", "fdy", "mx", "my")


def probability_layers(cells: DataFrame, cv: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Masked fine probability and extent per country, init and lead.

    ``thresholds`` holds ``country, init_date, p_grid`` (one scenario). The join
    of static fine cells to per-lead coarse values is on (grid, coarse cell).
    """
    j = cells.join(cv.drop("country"), ["grid_id", "cx", "cy"])
    # A row per country and init: few enough to send to the fine cells, which then stay where they are.
    j = j.join(F.broadcast(thresholds.select("country", "init_date", "p_grid")), ["country", "init_date"])
    p = F.when(F.col("inside"), F.col("probability")).otherwise(F.lit(0.0))
    return j.select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "xf", "yf",
        p.alias("probability"),
        F.when(p > F.col("p_grid"), 1).otherwise(0).alias("extent"),
    )


def outside_outlines(fine_values: DataFrame, fine: DataFrame, outline_centre: DataFrame) -> DataFrame:
    """The whole fine grid, uncropped, with 0 in cells whose centre lies inside the country's outline."""
    inside = outline_centre.select("country", F.col("i").alias("xf"), F.col("j").alias("yf"), F.lit(True).alias("inside"))
    cells = fine_values.join(fine.select("grid_id", "country"), "grid_id").join(inside, ["country", "xf", "yf"], "left")
    return cells.select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "xf", "yf",
        F.when(F.col("inside"), F.lit(0.0)).otherwise(F.col("probability")).alias("probability"),
    )


def coarse_cumulative_extent(cv: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per coarse cell, lead and scenario: extent of inside fine cells united over leads 0..L.

    Fine cells outside the outline hold 0, so their extent is ``0 > p_grid``.
    """
    thr = thresholds.select("country", "init_date", "scenario", "p_grid")
    j = cv.join(thr, ["country", "init_date"])
    flag = F.coalesce((F.col("probability") > F.col("p_grid")).cast("int"), F.lit(0))
    w = Window.partitionBy("grid_id", "init_date", "scenario", "cx", "cy").orderBy("forecast_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return j.select(
        "country", "grid_id", "init_date", "forecast_month", "cx", "cy", "scenario",
        F.max(flag).over(w).alias("cum_in"),
        (F.lit(0.0) > F.col("p_grid")).cast("int").alias("flag_out"),
    )


def cumulative_extent(layers: DataFrame) -> DataFrame:
    """extent_cum = max of extent over leads 0..L per country, init and fine cell."""
    w = Window.partitionBy("country", "init_date", "xf", "yf").orderBy("lead_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return layers.select(
        "country", "init_date", "lead_time", "xf", "yf", F.max("extent").over(w).alias("extent_cum")
    )


def cumulative_extent_cells(cells: DataFrame, cum: DataFrame) -> DataFrame:
    """Fine cumulative extent from the coarse one (same rows as ``cumulative_extent``)."""
    j = cells.join(cum.drop("country"), ["grid_id", "cx", "cy"])
    return j.select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "xf", "yf",
        F.when(F.col("inside"), F.col("cum_in")).otherwise(F.col("flag_out")).alias("extent_cum"),
    )


def extent_runs(layers: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged fine cells per row (gaps and islands)."""
    f = layers.where(F.col("extent") >= 0.5)
    w = Window.partitionBy("country", "init_date", "lead_time", "yf").orderBy("xf")
    g = f.withColumn("grp", F.col("xf") - F.row_number().over(w))
    return g.groupBy("country", "init_date", "lead_time", "yf", "grp").agg(
        F.min("xf").alias("x_from"), F.max("xf").alias("x_to")
    ).drop("grp")


def stack_layers(layers: DataFrame) -> DataFrame:
    """Probability and extent side by side, one row per fine cell.

    Both layers are columns of the same masked rows, so this is a projection,
    not a join.
    """
    return layers.select("country", "init_date", "lead_time", "xf", "yf", "probability", "extent")


def layer_arrays(cells: DataFrame, cv: DataFrame, thresholds: DataFrame, fine: DataFrame) -> DataFrame:
    """The layers of ``probability_layers`` with an array per init and lead instead of a row per fine cell.

    Where the fine cells of a country's window take their values from is worked out once.
    Each lead then only looks them up among its coarse values, so no fine cell is
    sorted or exchanged. ``x0, x1, y0, y1`` is the window; arrays are row-major.
    """
    # Cells outside the outline take the value that follows those of the coarse cells.
    at = F.when(F.col("inside"), F.col("cy") * F.col("nx") + F.col("cx")).otherwise(F.col("nx") * F.col("ny")).cast("int")
    # A group is the window of one country, bounded by its fine grid.
    windows = cells.join(fine.select("grid_id", "nx", "ny"), "grid_id").groupBy("country", "grid_id").agg(
        F.min("xf").alias("x0"), F.max("xf").alias("x1"), F.min("yf").alias("y0"), F.max("yf").alias("y1"),
        F.sort_array(F.collect_list(F.struct("yf", "xf", at.alias("at"))))["at"].alias("at"),
    )
    # Every coarse cell has a row for each lead, so a cell's place follows from its indices.
    leads = cv.groupBy("grid_id", "init_date", "forecast_month").agg(
        F.sort_array(F.collect_list(F.struct("cy", "cx", "probability")))["probability"].alias("coarse")
    )
    found = leads.withColumn("coarse", F.concat("coarse", F.array(F.lit(0.0)))).join(fine.select("grid_id", "country"), "grid_id").join(
        thresholds.select("country", "init_date", "p_grid"), ["country", "init_date"]
    )
    # Extents are told per coarse cell, then copied like the probabilities. The exchange below keeps this from being
    # worked out again for every fine cell.
    found = found.withColumn("flags", F.transform("coarse", lambda p: F.when(p > F.col("p_grid"), 1.0).otherwise(0.0)))
    # Leads are small until their arrays are filled, so they are dealt out by number, not by size. There is a
    # window per country: few enough to send to the leads.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = found.repartition(tasks, "grid_id", "init_date", "forecast_month").join(F.broadcast(windows), ["country", "grid_id"])
    return found.select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "x0", "x1", "y0", "y1",
        F.transform("at", lambda i: F.get("coarse", i)).alias("probability"), F.transform("at", lambda i: F.get("flags", i)).alias("extent"),
    )


def raster_tiles(layers: DataFrame, fine: DataFrame) -> DataFrame:
    """One raster per country, init, layer and lead, with its geometry, from ``layer_arrays``."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("layer"), F.col(name).alias("vals")) for name in ("probability", "extent"))))
    rasters = layers.withColumn("raster", each).join(fine.select("country", "west", "south", "fdx", "fdy"), "country")
    return rasters.select(
        "country", "init_date", "lead_time", "raster.layer",
        (F.col("west") + F.col("x0") * F.col("fdx")).alias("west"),
        (F.col("south") + F.col("y0") * F.col("fdy")).alias("south"),
        "fdx", "fdy",
        (F.col("x1") - F.col("x0") + 1).cast("int").alias("width"),
        (F.col("y1") - F.col("y0") + 1).cast("int").alias("height"),
        "raster.vals",
    )
