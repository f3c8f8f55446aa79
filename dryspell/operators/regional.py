"""Regional series: latitude-weighted box means, centred hindcasts, terciles, member maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REGION = ["country", "climate_region_code"]


def regional_mean(model: DataFrame, region_cells: DataFrame) -> DataFrame:
    """cos(lat)-weighted mean of model rainfall over each region's box cells.

    `model` holds cells or ``model_rows``, whose values are summed within their arrays: no
    value becomes a row. ``region_cells``: ``country, climate_region_code, grid_id, x, y, lat``.
    """
    rows = model if "vals" in model.columns else model.withColumns({"x_off": F.col("x"), "vals": F.array("value")})
    weighted = F.struct("x", F.cos(F.radians("lat")).alias("wt"))
    # A row per region and grid row: few enough to send to the fields, which then stay where they are.
    weights = region_cells.groupBy("climate_region_code", "grid_id", "y").agg(F.collect_list(weighted).alias("cells"))
    j = rows.select("country", "grid_id", "stream", "init_date", "member", "forecast_month", "y", "x_off", "vals").join(
        F.broadcast(weights), ["grid_id", "y"]
    )
    j = j.where(F.exists("cells", lambda cell: (cell["x"] >= F.col("x_off")) & (cell["x"] < F.col("x_off") + F.size("vals"))))

    def add(sums: Column, cell: Column) -> Column:
        part = cell["wt"] * F.get("vals", cell["x"] - F.col("x_off"))
        both = F.struct((sums["total"] + part).alias("total"), (sums["weight"] + cell["wt"]).alias("weight"))
        return F.when(part.isNotNull(), both).otherwise(sums)

    none = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))
    sums = j.withColumn("sums", F.aggregate("cells", none, add))
    return sums.groupBy(*REGION, "stream", "init_date", "member", "forecast_month").agg(
        F.try_divide(F.sum("sums.total"), F.sum("sums.weight")).alias("value")
    )


def centre_hindcast(series: DataFrame) -> DataFrame:
    """Hindcast series minus their mean over years and members (same region, month, fm)."""
    h = series.where(F.col("stream") == "hindcast")
    w = Window.partitionBy(*REGION, F.month("init_date"), "forecast_month")
    return h.select(
        *REGION, "init_date", "member", "forecast_month",
        (F.col("value") - F.avg("value").over(w)).alias("centred"),
    )


def regional_thresholds(centred: DataFrame) -> DataFrame:
    """Min, 1/3 and 2/3 quantiles (linear interpolation) and max of the centred hindcast."""
    g = centred.groupBy(*REGION, F.month("init_date").alias("init_month"), "forecast_month").agg(
        F.min("centred").alias("min"),
        F.percentile("centred", F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("q"),
        F.max("centred").alias("max"),
    )
    return g.select(
        *REGION, "init_month", "forecast_month", (F.col("forecast_month") - 1).alias("lead_time"),
        "min", F.col("q")[0].alias("tercile_lower"), F.col("q")[1].alias("tercile_upper"), "max",
    )


def member_anomalies(series: DataFrame) -> DataFrame:
    """Per region, forecast init and lead: member -> anomaly against the hindcast mean."""
    clim = (
        series.where(F.col("stream") == "hindcast")
        .groupBy(*REGION, F.month("init_date").alias("init_month"), "forecast_month")
        .agg(F.avg("value").alias("hmean"))
    )
    fc = series.where(F.col("stream") == "forecast").withColumn("init_month", F.month("init_date"))
    j = fc.join(clim, [*REGION, "init_month", "forecast_month"], "left")
    g = j.groupBy(*REGION, "init_date", "forecast_month").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("member", (F.col("value") - F.col("hmean")).alias("a"))))
        ).alias("forecast")
    )
    return g.select(
        *REGION, "init_date", (F.col("forecast_month") - 1).alias("lead_time"), "forecast",
        F.size("forecast").cast("int").alias("n_members"),
    )


def with_thresholds(anoms: DataFrame, thresholds: DataFrame) -> DataFrame:
    a = anoms.withColumn("init_month", F.month("init_date"))
    t = thresholds.select(*REGION, "init_month", "lead_time", "tercile_lower", "tercile_upper")
    return a.join(t, [*REGION, "init_month", "lead_time"])


def regional_member_trigger(joined: DataFrame, n_first: int = 51) -> DataFrame:
    """Share of the first ``n_first`` members below the lower tercile; flagged above p_min."""
    below = F.size(
        F.filter(F.map_entries("forecast"), lambda e: (e["key"] < n_first) & (e["value"] < F.col("tercile_lower")))
    )
    share = below / F.lit(float(n_first))
    return joined.select(
        *REGION, "init_date", "lead_time", share.alias("share"),
        F.when(share > F.col("p_min"), 1).otherwise(0).alias("triggered"),
    )


def share_below(joined: DataFrame) -> DataFrame:
    """Per region and init: '{lead}_month' -> share of members strictly below that lead's tercile."""
    ok = joined.where((F.col("n_members") > 0) & F.col("tercile_lower").isNotNull())
    n_below = F.size(F.filter(F.map_values("forecast"), lambda v: v < F.col("tercile_lower")))
    e = ok.select(*REGION, "init_date", "lead_time", (n_below / F.col("n_members")).alias("share"))
    g = e.groupBy(*REGION, "init_date").agg(
        F.array_sort(F.collect_list(F.struct("lead_time", "share"))).alias("l")
    )
    return g.select(
        *REGION, "init_date",
        F.map_from_entries(
            F.transform("l", lambda s: F.struct(F.concat(s["lead_time"].cast("string"), F.lit("_month")), s["share"]))
        ).alias("shares"),
    )
