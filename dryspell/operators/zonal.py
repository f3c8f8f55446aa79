"""Zonal statistics over the fine grid, computed from coarse-cell weights.

A zone's touched fine cells inside the cropped raster are reduced once to
weights per (coarse cell, inside-outline): every fine cell with the same key
has the same value at every lead. Likelihood (a weighted median), area share
and population sums then join these small weight tables to per-lead coarse
values, so the cost grows with zones x coarse cells x leads, never with the
100-fold upsampled grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.numeric import round2_half_even


def zone_weights(touched: DataFrame, cells: DataFrame, key: list[str]) -> DataFrame:
    """(country, *key, grid_id, cx, cy, inside, w) from touched fine cells in the window."""
    t = touched.select("country", *key, F.col("i").alias("xf"), F.col("j").alias("yf"))
    j = t.join(cells, ["country", "xf", "yf"])
    return j.groupBy("country", *key, "grid_id", "cx", "cy", "inside").agg(F.count(F.lit(1)).alias("w"))


def zone_windows(touched: DataFrame, cells: DataFrame, key: list[str]) -> DataFrame:
    """Per zone: touched cells present in the raster and the size of their bounding window."""
    t = touched.select("country", *key, F.col("i").alias("xf"), F.col("j").alias("yf"))
    j = t.join(cells.select("country", "xf", "yf"), ["country", "xf", "yf"])
    return j.groupBy("country", *key).agg(
        F.count(F.lit(1)).alias("n_touched"),
        ((F.max("xf") - F.min("xf") + 1) * (F.max("yf") - F.min("yf") + 1)).cast("bigint").alias("window_cells"),
    )


def zone_values(weights: DataFrame, cv: DataFrame, key: list[str]) -> DataFrame:
    """Per zone and lead: distinct fine values with their cell counts."""
    j = weights.join(cv.drop("country"), ["grid_id", "cx", "cy"])
    val = F.when(F.col("inside"), F.col("probability")).otherwise(F.lit(0.0))
    return j.groupBy("country", *key, "init_date", "forecast_month", val.alias("val")).agg(
        F.sum("w").alias("w")
    )


def weighted_median(values: DataFrame, group: list[str]) -> DataFrame:
    """Median of non-NULL ``val`` repeated ``w`` times: mean of the two middle values.

    A running sum of weights over the sorted distinct values finds the middle
    ranks; each group holds at most one row per distinct value of the zone.
    """
    v = values.where(F.col("val").isNotNull())
    w_all = Window.partitionBy(*group)
    w_ord = w_all.orderBy("val").rowsBetween(Window.unboundedPreceding, 0)
    r = (
        v.withColumn("n", F.sum("w").over(w_all))
        .withColumn("cum", F.sum("w").over(w_ord))
        .withColumn("before", F.col("cum") - F.col("w"))
    )
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)

    def at(k):
        return (F.col("before") <= k) & (k < F.col("cum"))

    return r.groupBy(*group).agg(
        F.max(F.when(at(k1), F.col("val"))).alias("m1"),
        F.max(F.when(at(k2), F.col("val"))).alias("m2"),
    ).select(*group, ((F.col("m1") + F.col("m2")) / 2).alias("median"))


def _value_at(arr: str, k: str) -> str:
    """SQL: the k-th (0-based) element of the run-length list ``arr`` of (val, w)."""
    return (
        f"aggregate({arr}, named_struct('c', cast(0 as bigint), 'v', cast(null as double)), "
        f"(acc, s) -> named_struct('c', acc.c + s.w, 'v', "
        f"CASE WHEN acc.v IS NULL AND {k} < acc.c + s.w THEN s.val ELSE acc.v END), acc -> acc.v)"
    )


def zonal_stats(values: DataFrame, windows: DataFrame, thresholds: DataFrame, key: list[str]) -> DataFrame:
    """Per zone, lead and scenario: likelihood, cells above p_admin, window size, trigger.

    One grouped aggregate: the count above the threshold, and the zone's
    distinct values with their cell counts, from which the weighted median is
    read. A part of `key` that ``windows`` lack tells versions of the values apart. A group holds at most one entry per distinct value of the zone.
    ``thresholds``: ``country, init_date, scenario, p_admin, area_min``.
    """
    group = ["country", *key, "init_date", "forecast_month"]
    thr = thresholds.select("country", "init_date", "scenario", "p_admin", "area_min")
    agg = values.join(thr, ["country", "init_date"]).groupBy(*group, "scenario").agg(
        F.sum(F.when(F.col("val") > F.col("p_admin"), F.col("w")).otherwise(0)).alias("n_above"),
        F.first("area_min").alias("area_min"),
        F.array_sort(F.collect_list(F.when(F.col("val").isNotNull(), F.struct("val", F.col("w").cast("bigint").alias("w"))))).alias("arr"),
    )
    agg = agg.withColumn("n", F.expr("aggregate(arr, cast(0 as bigint), (acc, s) -> acc + s.w)"))
    med = F.expr(
        f"({_value_at('arr', '(n - 1) div 2')} + {_value_at('arr', 'n div 2')}) / 2"
    )
    out = agg.join(windows, [column for column in ["country", *key] if column in windows.columns])
    share = F.col("n_above") / F.col("window_cells")
    return out.select(
        *group,
        (F.col("forecast_month") - 1).alias("lead_time"),
        "scenario",
        "n_touched",
        "window_cells",
        F.col("n_above").cast("bigint").alias("n_above"),
        round2_half_even(F.when(F.col("n") > 0, med)).alias("likelihood"),
        share.alias("share"),
        F.when(share > F.col("area_min"), 1).otherwise(0).alias("triggered"),
    )


def threshold_curves(values: DataFrame, windows: DataFrame, key: list[str]) -> DataFrame:
    """Per zone and lead, how many cells exceed any threshold: ``curve`` and the size of the zone's window.

    `curve` lists the zone's distinct probabilities, ascending, each with the number of
    cells at or above it. It answers every threshold, so that further ones cost a
    look-up per zone instead of a pass over its cells.
    """
    group = ["country", *key, "init_date", "forecast_month"]
    above = Window.partitionBy(*group).orderBy(F.desc_nulls_last("val")).rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("val").isNotNull(), F.struct("val", F.sum("w").over(above).cast("bigint").alias("cells")))
    curves = values.select(*group, step.alias("step")).groupBy(*group).agg(F.sort_array(F.collect_list("step")).alias("curve"))
    return curves.join(windows.select("country", *key, "window_cells"), ["country", *key])


def curve_triggers(curves: DataFrame, thresholds: DataFrame, key: list[str]) -> DataFrame:
    """Area share above ``p_admin`` and trigger of each zone, lead and scenario, read from ``threshold_curves``."""
    thr = thresholds.select("country", "init_date", "scenario", "p_admin", "area_min")
    both = curves.join(thr, ["country", "init_date"])
    first = F.get(F.filter("curve", lambda step: step["val"] > F.col("p_admin")), F.lit(0))
    n_above = F.coalesce(first["cells"], F.lit(0))
    share = n_above / F.col("window_cells")
    return both.select(
        "country", *key, "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "scenario", n_above.alias("n_above"),
        share.alias("share"), F.when(share > F.col("area_min"), 1).otherwise(0).alias("triggered"),
    )


def sorted_probs(values: DataFrame, key: list[str]) -> DataFrame:
    """The zone's fine probabilities as one ascending array (NULLs first)."""
    group = ["country", *key, "init_date", "forecast_month"]
    return values.groupBy(*group).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("val", "w"))),
                lambda s: F.array_repeat(s["val"], s["w"].cast("int")),
            )
        ).alias("probs")
    )
