"""Region and admin forecasts: triggers, alert classes and population exposed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.functions import alerts as A
from dryspell.operators import grid as G
from dryspell.operators import spatial as S
from dryspell.plans.context import AREAS, Forecasts
from dryspell.sources import config as C
from dryspell.sources import population as P

REGION = ["country", "climate_region_code"]


def region_forecast(f: Forecasts, thresholds: DataFrame | None = None) -> DataFrame:
    """Per climate region, init and lead: terciles, member map, likelihood, trigger, class.

    Cells are the union of the region's level-2 zones' touched cells, counted
    once. The region's adm_level is the country's largest configured level.
    Without `thresholds`, the configured ones apply.
    """
    if thresholds is None:
        return f.monthly("region_forecast", lambda job: _region_forecast(job, None))
    return _region_forecast(f, thresholds)


def _region_forecast(f: Forecasts, thresholds: DataFrame | None) -> DataFrame:
    st = f.region_stats(thresholds)
    s = f.settings.select(
        "country", F.array_max("admin_levels").alias("adm_level"), "alert_by", "config_levels"
    )
    th = f.regional_thresholds.select(*REGION, "init_month", "lead_time", "tercile_lower", "tercile_upper")
    ma = f.member_anomalies.select(*REGION, "init_date", "lead_time", "forecast")
    out = (
        st.join(s, "country")
        .withColumn("init_month", F.month("init_date"))
        .join(th, [*REGION, "init_month", "lead_time"], "left")
        .join(ma, [*REGION, "init_date", "lead_time"], "left")
    )
    return out.select(
        "country", "climate_region_code", "init_date", "lead_time", "adm_level",
        "tercile_lower", "tercile_upper", "forecast", "likelihood", "triggered",
        A.classify(F.col("alert_by"), F.col("triggered"), F.col("likelihood"), F.col("config_levels")).alias("alert_class"),
        "scenario",
    )


def fan_out_admin(f: Forecasts, rf: DataFrame) -> DataFrame:
    """One admin stub per configured level, member pcode and lead; a pcode in several
    regions keeps the greatest region code."""
    levels = f.settings.select("country", F.explode("admin_levels").alias("adm_level"))
    members = C.region_members(f.regions).join(levels, ["country", "adm_level"])
    r = rf.select(*REGION, "init_date", "lead_time", "forecast", "scenario")
    stubs = members.select("country", "adm_level", "pcode", "climate_region_code").join(r, REGION)
    # Only regions with a forecast can own an area's stub.
    return stubs.groupBy("country", "adm_level", "pcode", "init_date", "lead_time", "scenario").agg(
        F.max_by("forecast", "climate_region_code").alias("forecast"), F.max("climate_region_code").alias("climate_region_code")
    ).select("country", "adm_level", "pcode", "init_date", "lead_time", "climate_region_code", "forecast", "scenario")


def country_pixels(f: Forecasts) -> DataFrame:
    """Clean population pixels with their country."""
    pixels = P.clean_population(P.population_pixels(f.inputs.population_tiles, f.domains))
    return pixels.join(S.pixel_grids(f.domains).select("country", "grid_id"), "grid_id")


def population_tables(f: Forecasts):
    """Static population inputs: per admin zone total people over touched pixels, and
    people of touched pixels grouped by the coarse cell of their fine cell."""
    if getattr(f, "_population", None) is None:
        f._population = _population_tables(f)
    return f._population


def _population_tables(f: Forecasts):
    pix, pgrid = country_pixels(f), S.pixel_grids(f.domains)
    touched = S.cover_touched(f.admin_zones.select("country", "pcode", "geometry"), pgrid, ["pcode"])
    zp = touched.select("country", "pcode", F.col("i").alias("x"), F.col("j").alias("y")).join(
        pix.select("country", "x", "y", "lon", "lat", "people"), ["country", "x", "y"]
    )
    made_from = (*AREAS, "population_tiles")
    total = f.shared("zone_people", made_from, lambda: zp.groupBy("country", "pcode").agg(F.sum("people").alias("total")))
    located = locate_pixels(f, pix)
    zcell = zp.join(located.select("country", "x", "y", "grid_id", "cx", "cy", "inside"), ["country", "x", "y"])
    cell = ["country", "pcode", "grid_id", "cx", "cy", "inside"]
    by_cell = f.shared("zone_people_by_cell", made_from, lambda: zcell.groupBy(*cell).agg(F.sum("people").alias("people")))
    return pix, total, by_cell, located


def locate_pixels(f: Forecasts, pix: DataFrame) -> DataFrame:
    """Each clean pixel with the fine raster cell holding its centre (absent if outside)."""
    g = f.fine.select("country", F.col("west").alias("fw"), F.col("south").alias("fs"), "fdx", "fdy")
    p = pix.join(g, "country").select(
        "country", "x", "y", "people",
        F.floor((F.col("lon") - F.col("fw")) / F.col("fdx")).cast("int").alias("xf"),
        F.floor((F.col("lat") - F.col("fs")) / F.col("fdy")).cast("int").alias("yf"),
    )
    return p.join(f.window_cells, ["country", "xf", "yf"])


def zonal_sum(f: Forecasts, thresholds: DataFrame | None = None) -> DataFrame:
    """Affected and total people per admin zone and lead over the pixels it touches."""
    thr = thresholds if thresholds is not None else f.baseline
    _, total, by_cell, _ = population_tables(f)
    cum = G.coarse_cumulative_extent(f.coarse_values, thr)
    sums = affected_people(by_cell, total, cum)
    zones = f.admin_zones.select("country", "pcode")
    leads = f.coarse_values.select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time")
    ).distinct()
    base = zones.join(leads, "country").join(
        thr.select("country", "init_date", "scenario"), ["country", "init_date"]
    )
    k = ["country", "pcode", "init_date", "lead_time", "scenario"]
    out = base.join(sums, k, "left").join(total.withColumnRenamed("total", "t0"), ["country", "pcode"], "left")
    return out.select(
        *k,
        F.coalesce("affected", F.lit(0.0)).alias("affected"),
        F.coalesce("total", "t0", F.lit(0.0)).alias("total"),
    )


def affected_population_cells(f: Forecasts, thresholds: DataFrame | None = None) -> DataFrame:
    """Clean pixels whose centre's fine cell has cumulative extent 1 at the lead."""
    located = locate_pixels(f, country_pixels(f))
    cum = G.coarse_cumulative_extent(f.coarse_values, thresholds if thresholds is not None else f.baseline)
    j = located.join(cum.drop("country"), ["grid_id", "cx", "cy"])
    flag = F.when(F.col("inside"), F.col("cum_in")).otherwise(F.col("flag_out"))
    return j.where(flag == 1).select(
        "country", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "x", "y", "people", "scenario"
    )


def attach_population(trig: DataFrame, sums: DataFrame) -> DataFrame:
    """floor(affected) and its share of the total for triggered rows; 0 and 0.0 otherwise.

    A missing or zero total gives 0.0 rather than a division error.
    """
    k = ["country", "pcode", "init_date", "lead_time", "scenario"]
    x = trig.join(sums.select(*k, "affected", "total"), k, "left")
    pop = F.floor(F.coalesce("affected", F.lit(0.0))).cast("bigint")
    perc = F.when(F.col("total") > 0, pop.cast("double") / F.col("total") * 100).otherwise(F.lit(0.0))
    on = F.col("triggered") == 1
    return x.withColumn("pop_affected", F.when(on, pop).otherwise(F.lit(0).cast("bigint"))).withColumn(
        "pop_affected_perc", F.when(on, perc).otherwise(F.lit(0.0))
    )


def admin_forecast(f: Forecasts, thresholds: DataFrame | None = None, with_population: bool = True) -> DataFrame:
    """Per admin area, init and lead: own likelihood, trigger, class and people exposed.

    Population work is joined only for (country, init) pairs with a trigger,
    via a semi-join, so quiet months skip it. Without `thresholds`, the
    configured ones apply.
    """
    if thresholds is None and with_population:
        return f.monthly("admin_forecast", lambda job: _admin_forecast(job, None, True))
    return _admin_forecast(f, thresholds, with_population)


def _admin_forecast(f: Forecasts, thresholds: DataFrame | None, with_population: bool) -> DataFrame:
    rf = region_forecast(f, thresholds)
    fan = fan_out_admin(f, rf)
    st = f.admin_stats(thresholds).select("pcode", "adm_level", "init_date", "lead_time", "scenario", "likelihood", "triggered")
    s = f.settings.select("country", "alert_by", "config_levels")
    j = fan.join(st, ["pcode", "adm_level", "init_date", "lead_time", "scenario"]).join(s, "country")
    j = j.withColumn(
        "alert_class", A.classify(F.col("alert_by"), F.col("triggered"), F.col("likelihood"), F.col("config_levels"))
    )
    cols = [
        "country", "adm_level", "pcode", "init_date", "lead_time", "climate_region_code", "forecast",
        "likelihood", "triggered", "alert_class",
    ]
    if not with_population:
        return j.select(*cols, "scenario")
    active = j.where(F.col("triggered") == 1).select("country", "init_date", "scenario").distinct()
    thr = thresholds if thresholds is not None else f.baseline
    busy = thr.join(active, ["country", "init_date", "scenario"], "left_semi")
    _, total, by_cell, _ = population_tables(f)
    sums = affected_people(by_cell, total, G.coarse_cumulative_extent(f.coarse_values, busy))
    withpop = attach_population(j, sums)
    return withpop.select(*cols, "pop_affected", "pop_affected_perc", "scenario")


def affected_people(by_cell: DataFrame, total: DataFrame, cum: DataFrame) -> DataFrame:
    """Affected people per zone, lead and scenario from coarse cumulative extents."""
    j = by_cell.join(cum.drop("country"), ["grid_id", "cx", "cy"])
    flag = F.when(F.col("inside"), F.col("cum_in")).otherwise(F.col("flag_out"))
    keys = ["country", "pcode", "init_date", "forecast_month", "scenario"]
    aff = j.groupBy(*keys).agg(F.sum(F.when(flag == 1, F.col("people")).otherwise(0.0)).alias("affected"))
    return aff.join(total, ["country", "pcode"], "left").select(
        "country", "pcode", "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "scenario",
        "affected", F.coalesce("total", F.lit(0.0)).alias("total"),
    )
