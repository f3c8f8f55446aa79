"""Cell-level ensemble statistics: rain in mm, model rainfall, terciles, probabilities.

Inputs are clean cell rows (``grid_id, stream, init_date, member,
forecast_month, x, y, tprate``). Every group is keyed by grid and cell, so the
work partitions by cell; no grid is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions import time as T
from dryspell.functions.numeric import interpolate

CELL = ["grid_id", "x", "y"]
SERIES = ["grid_id", "stream", "init_date", "member", "x", "y"]


def basis_days(day_month: int | None = None) -> Column:
    """Days of each row's month, as if every init were in calendar month `day_month`, if given."""
    init = F.col("init_date") if day_month is None else F.make_date(F.lit(T.DAY_BASIS_YEAR), F.lit(day_month), F.lit(1))
    return T.basis_days(init, F.col("forecast_month"))


def to_mm(cells: DataFrame, day_month: int | None = None) -> DataFrame:
    """Add ``mm``: the rain rate over the month's days on the 1991 day basis.

    Days are counted as if every init were in calendar month `day_month`, if given.
    """
    return cells.withColumn("mm", T.rate_to_mm(F.col("tprate"), basis_days(day_month)))


def rolling_3m(mm_cells: DataFrame, value: str = "mm", window: str = "shifted") -> DataFrame:
    """Three-month sums per member and cell.

    ``shifted`` (default) sums months k..k+2 but only those >= 3, so months
    1..6 give m3, m3+m4, m3+m4+m5, m4+m5+m6, m5+m6, m6. ``forward`` sums k..k+2.
    NULL when no month contributes. Each window partition holds one series of
    at most six months.
    """
    w = Window.partitionBy(*SERIES).orderBy("forecast_month").rangeBetween(0, 2)
    v = F.col(value)
    if window == "shifted":
        v = F.when(F.col("forecast_month") >= 3, v)
    return mm_cells.withColumn("mm3", F.sum(v).over(w))


def with_init_month(df: DataFrame) -> DataFrame:
    """Add the calendar month of the init, unless the rows came with it: those are already together by it."""
    return df if "init_month" in df.columns else df.withColumn("init_month", F.month("init_date"))


def with_country(df: DataFrame, settings: DataFrame, grids: DataFrame) -> DataFrame:
    """Attach the country and its settings to grid-keyed rows (both tables are per country)."""
    g = grids.select("grid_id", "country")
    return df.join(g, "grid_id").join(settings, "country")


def model_rows(fields: DataFrame, settings: DataFrame, grids: DataFrame, day_month: int | None = None) -> DataFrame:
    """Model rainfall of accepted fields, one array per grid row: ``vals`` holds the cells from ``x_off`` on.

    That is monthly mm, or the shifted 3-month sum where the country's model uses 3
    months. Keeps ``country`` and the settings columns the statistics need (``p_min``,
    ``tercile_q``). `day_month` is that of ``to_mm``. Values stay in arrays until they
    are grouped by cell, so sorts and exchanges handle a row per grid row, not per cell.
    """
    s = settings.select("country", "window_months", "p_min", "tercile_q")
    known = with_country(with_init_month(fields).where(F.size("vals") > 0), s, grids).where(F.col("window_months").isNotNull())
    # In an array of its own, the number of days is computed once for all values.
    in_mm = F.transform(F.array(basis_days(day_month)), lambda days: F.transform("vals", lambda v: F.when(~F.isnan(v), T.rate_to_mm(v, days))))
    mm = known.withColumn("mm", in_mm[0])
    series = Window.partitionBy("grid_id", "init_month", "stream", "init_date", "member", "x_off", "y_off").orderBy("forecast_month").rangeBetween(0, 2)
    months = F.collect_list(F.when((F.col("window_months") == 3) & (F.col("forecast_month") >= 3), F.col("mm"))).over(series)

    def shifted(_: Column, i: Column) -> Column:
        given = [F.get(F.get("months", F.lit(k)), i) for k in range(3)]
        total = sum((F.coalesce(v, F.lit(0.0)) for v in given[1:]), F.coalesce(given[0], F.lit(0.0)))
        return F.when(F.coalesce(*given).isNotNull(), total)

    value = F.when(F.col("window_months") == 3, F.transform("mm", shifted)).otherwise(F.col("mm"))
    tiles = mm.withColumn("months", months).withColumn("value", value)
    rows = F.transform(
        F.sequence(F.lit(0), F.expr("cast((size(value) - 1) div width as int)")),
        lambda r: F.struct((F.col("y_off") + r).alias("y"), F.slice("value", r * F.col("width") + 1, F.col("width")).alias("vals")),
    )
    return tiles.select("country", "grid_id", "stream", "init_date", "init_month", "member", "forecast_month", "x_off", "p_min", "tercile_q", F.inline(rows))


def model_groups(rows: DataFrame) -> DataFrame:
    """``model_rows`` brought together in ``rows``, by grid row, calendar month and forecast month.

    That is what terciles compare. Forecasts have a group per init, whose members are compared.
    """
    init = F.when(F.col("stream") == "forecast", F.col("init_date")).alias("init_date")
    key = ["country", "grid_id", "stream", "init_month", "forecast_month", "y", "p_min", "tercile_q"]
    return rows.groupBy(*key, init).agg(F.collect_list(F.struct("init_date", "member", "x_off", "vals")).alias("rows"))


def grouped_rows(groups: DataFrame) -> DataFrame:
    """The ``model_rows`` of ``model_groups``."""
    return groups.select(*(c for c in groups.columns if c not in ("init_date", "rows")), F.inline("rows"))


def model_cells(rows: DataFrame) -> DataFrame:
    """One row per cell of ``model_rows``: ``x, y, value``."""
    cells = rows.select(*(c for c in rows.columns if c != "vals"), F.posexplode("vals").alias("pos", "value"))
    return cells.withColumn("x", F.col("x_off") + F.col("pos")).drop("x_off", "pos")


def _values(model: DataFrame, key: list[str], *also: str) -> DataFrame:
    """``*key, x, y, values, *also``: all non-NULL values of each cell in one array, for cells, ``model_rows`` or ``model_groups``.

    A cell has a value per year and member.
    """
    same = [F.first(name).alias(name) for name in also]
    if "rows" in model.columns:
        rows = model.select(*key, "y", "rows", *also)
    elif "vals" in model.columns:
        rows = model.groupBy(*key, "y").agg(F.collect_list(F.struct("x_off", "vals")).alias("rows"), *same)
    else:
        return model.groupBy(*key, "x", "y").agg(F.collect_list("value").alias("values"), *same)
    held = F.array_distinct(F.transform("rows", lambda row: F.sequence(row["x_off"], row["x_off"] + F.size(row["vals"]) - 1)))

    def cell(x: Column) -> Column:
        values = F.transform("rows", lambda row: F.get(row["vals"], x - row["x_off"]))
        return F.struct(x.alias("x"), F.filter(values, lambda v: v.isNotNull()).alias("values"))

    cells = F.inline(F.transform(F.array_distinct(F.flatten(held)), cell))
    return rows.select(*key, "y", *also, cells)


def cell_tercile(model: DataFrame) -> DataFrame:
    """Lower tercile per grid, init calendar month, forecast month and cell from the hindcast.

    Exact linear interpolation at q = ``tercile_q`` of the country, between the two
    sorted values around q*(n-1). `model` holds cells, ``model_rows`` or ``model_groups``.
    """
    hind = with_init_month(model.where(F.col("stream") == "hindcast"))
    found = _values(hind, ["grid_id", "init_month", "forecast_month"], "tercile_q")
    found = found.withColumn("values", F.sort_array("values")).withColumn("h", F.col("tercile_q") * (F.size("values") - 1))
    lo, hi = (F.get("values", rank.cast("int")) for rank in (F.floor("h"), F.ceil("h")))
    return found.select(
        "grid_id", "init_month", "forecast_month", "x", "y",
        interpolate(lo, hi, F.col("h")).alias("tercile"), F.size("values").cast("bigint").alias("n_values"),
    )


def approx_cell_tercile(model: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Lower tercile per cell from mergeable quantile sketches (rank error ~ 1/accuracy).

    Each country's q is a constant inside its own aggregate, so the sketch runs
    as a partial plus final aggregate with no per-cell sort at all.
    """
    hind = model.where(F.col("stream") == "hindcast").withColumn(
        "init_month", F.month("init_date")
    )
    key = ["grid_id", "init_month", "forecast_month", "x", "y"]
    # percentile_approx needs a literal percentage, so sketch a fixed ladder of
    # quantiles in steps of 0.005 and read the country's q from it; the ladder
    # step adds at most 0.25 % of rank error to the sketch's own.
    ladder = F.array(*[F.lit(k / 200) for k in range(1, 200)])
    agg = hind.groupBy(*key, "tercile_q").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", ladder, accuracy).alias("qs"),
    )
    idx = F.least(F.greatest(F.round(F.col("tercile_q") * 200).cast("int"), F.lit(1)), F.lit(199))
    return agg.select(
        *key,
        F.when(F.col("n_values") > 0, F.element_at("qs", idx)).alias("tercile"),
        F.col("n_values").cast("bigint"),
    )


def forecast_members(accepted: DataFrame) -> DataFrame:
    """Distinct members among accepted forecast fields, per grid and init."""
    return (
        accepted.where(F.col("stream") == "forecast")
        .groupBy("grid_id", "init_date")
        .agg(F.count_distinct("member").alias("n_members"))
    )


def tercile_probability(model: DataFrame, terciles: DataFrame, members: DataFrame) -> DataFrame:
    """Share of members at or below the cell's lower tercile, per forecast cell and lead.

    NULL member values count only in the denominator; a missing tercile gives 0.
    `model` holds cells, ``model_rows`` or ``model_groups``.
    """
    fc = with_init_month(model.where(F.col("stream") == "forecast"))
    key = ["grid_id", "init_month", "forecast_month", "x", "y"]
    j = _values(fc, ["grid_id", "init_month", "init_date", "forecast_month"]).join(terciles.select(*key, "tercile"), key, "left")
    agg = j.withColumn("n_below", F.size(F.filter("values", lambda v: v <= F.col("tercile"))))
    return agg.join(members, ["grid_id", "init_date"]).select(
        "grid_id",
        "init_date",
        "forecast_month",
        (F.col("forecast_month") - 1).alias("lead_time"),
        "x",
        "y",
        (F.col("n_below") / F.col("n_members")).alias("probability"),
    )


def climatology_mean(model: DataFrame) -> DataFrame:
    """Hindcast mean model rainfall per cell, init calendar month and forecast month."""
    hind = model.where(F.col("stream") == "hindcast").withColumn(
        "init_month", F.month("init_date")
    )
    return hind.groupBy("grid_id", "init_month", "forecast_month", "x", "y").agg(
        F.avg("value").alias("clim_mean"), F.count("value").alias("n_values")
    )


def ensemble_mean(model: DataFrame) -> DataFrame:
    """Mean forecast model rainfall over members per cell and lead."""
    fc = model.where(F.col("stream") == "forecast")
    return fc.groupBy("grid_id", "init_date", "forecast_month", "x", "y").agg(
        F.avg("value").alias("ens_mean")
    )


def member_anomaly(model: DataFrame, clim: DataFrame) -> DataFrame:
    """Each forecast member's model rainfall minus its cell's climatology (inner match)."""
    fc = model.where(F.col("stream") == "forecast").withColumn("init_month", F.month("init_date"))
    key = ["grid_id", "init_month", "forecast_month", "x", "y"]
    j = fc.join(clim.select(*key, "clim_mean"), key, "inner")
    return j.select(
        "grid_id", "init_date", "member", "forecast_month", "x", "y",
        (F.col("value") - F.col("clim_mean")).alias("anomaly"),
        *([c for c in ("country", "p_min") if c in fc.columns]),
    )


def negative_anomaly_flag(anom: DataFrame, members: DataFrame, t: float | None = None) -> DataFrame:
    """Share of members with a negative anomaly; flag when above ``t`` (default the country's p_min)."""
    thr = F.lit(t) if t is not None else F.first("p_min")
    agg = anom.groupBy("grid_id", "init_date", "forecast_month", "x", "y").agg(
        F.count_if(F.col("anomaly") < 0).alias("n_neg"), thr.alias("t")
    )
    out = agg.join(members, ["grid_id", "init_date"])
    share = F.col("n_neg") / F.col("n_members")
    return out.select(
        "grid_id", "init_date", "forecast_month", "x", "y",
        share.alias("share"),
        F.when(share > F.col("t"), 1).otherwise(0).alias("flag"),
    )


def below_average_extent(ens: DataFrame, clim: DataFrame) -> DataFrame:
    """1 where the ensemble-mean forecast is below the climatological mean."""
    e = ens.withColumn("init_month", F.month("init_date"))
    key = ["grid_id", "init_month", "forecast_month", "x", "y"]
    j = e.join(clim.select(*key, "clim_mean"), key, "inner")
    return j.select(
        "grid_id", "init_date", "forecast_month", "x", "y",
        F.when(F.col("ens_mean") < F.col("clim_mean"), 1)
        .when(F.col("ens_mean").isNotNull() & F.col("clim_mean").isNotNull(), 0)
        .alias("below"),
    )


def valid_times(fields: DataFrame) -> DataFrame:
    """Per forecast init and month: lead, valid month, label, days and 3-month days."""
    d = fields.where(F.col("stream") == "forecast").select("init_date", "forecast_month").distinct()
    lead = F.col("forecast_month") - 1
    vd = T.valid_date(F.col("init_date"), lead)
    return d.select(
        "init_date",
        "forecast_month",
        lead.alias("lead_time"),
        vd.alias("valid_date"),
        T.month_label(vd).alias("label"),
        T.days_in_month(vd).alias("days"),
        T.days_3m(vd).alias("days_3m"),
    )
