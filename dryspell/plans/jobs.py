"""Job entry points: each takes (spark, input folder) and returns a DataFrame.

Each function reads the input tables under the folder. It builds the shared
tables that don't exist yet for these inputs, and returns a plan on top of them;
the caller decides when to run that. Jobs that persist (stores,
layers, outboxes) write under the cluster's shared folder, one area per input
folder, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell import session
from dryspell.session import store_root
from dryspell.operators import ensemble as E
from dryspell.operators import events as EV
from dryspell.operators import grid as G
from dryspell.operators import history as H
from dryspell.operators import regional as R
from dryspell.operators import spatial as S
from dryspell.operators import zonal as Z
from dryspell.plans import forecasts as FP
from dryspell.plans.context import BASELINE, Forecasts, SomeMonths, keep
from dryspell.plans.runs import MONTH, Runs
from dryspell.sources import boundaries as B
from dryspell.sources import config as C
from dryspell.sources import ensemble as I
from dryspell.sources import population as P
from dryspell.sources import sinks
from dryspell.schemas import INPUTS
from dryspell.streaming import fields as SF
from dryspell.functions import alerts as A
from dryspell.functions import time as T
from dryspell.functions.numeric import trunc_toward_zero


def _f(spark: SparkSession, root: str) -> Forecasts:
    session.configure(spark)
    return Forecasts(spark, root)


def _written(f: Forecasts, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` as the table `name` of the folder's store, and read them from there."""
    return sinks.write_table(rows, f"{store_root(f.spark, f.inputs.root)}/tables/{name}", list(partition_by))


# ingest ------------------------------------------------------------------

def ingest_ensemble_fields(spark: SparkSession, root: str) -> DataFrame:
    """Write clean cells by grid and init month, along with the messages left out.

    Only months that the input holds are replaced, and only they are returned.
    """
    f = _f(spark, root)
    base, key = f"{store_root(spark, root)}/tables", ["grid_id", "init_date"]
    _written(f, "quarantine", I.rejected_fields(f.inputs.ensemble_fields, f.messages), "reason")
    months = f.messages.select(*key).distinct()
    sinks.write_partitions(f.cells, f"{base}/cells", key, months)
    rows = sinks.read_partitions(spark, f"{base}/cells", key, f.cells.schema)
    # A row per grid and month.
    return rows.join(F.broadcast(months), key, "left_semi").select(*f.cells.columns)


def quarantine_ensemble_fields(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return _written(f, "quarantine", I.rejected_fields(f.inputs.ensemble_fields, f.messages), "reason")


def ingest_population(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return _written(f, "pixels", P.population_pixels(f.inputs.population_tiles, f.domains), "grid_id")


def clean_population(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return P.clean_population(P.population_pixels(f.inputs.population_tiles, f.domains))


def ingest_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Write clean zones, and a report of the features whose rings had to be closed."""
    f = _f(spark, root)
    _written(f, "unclosed_features", B.unclosed_features(f.inputs.boundaries), "country")
    zones = f.zones.select(
        "pcode", "country", "adm_level", "name", "parent_pcode", "geometry", "n_polygons", "n_vertices"
    )
    return _written(f, "zones", zones, "country")


def mosaic_fields(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return I.mosaic(f.inputs.ensemble_fields, f.domains)


# configuration ---------------------------------------------------------------

def country_settings(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return f.settings.drop("config_levels")


def season_calendar_entries(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).calendar


def build_climate_regions(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return _written(f, "regions", f.regions, "country")


def effective_runs(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).runs


def run_timestamp(spark: SparkSession, root: str) -> DataFrame:
    r = Runs(_f(spark, root))
    return r.runs.select("country", "run_month", "run_ts")


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    m = f.inputs.run_requests.select(T.parse_month(F.col("run_month")).alias("run_month")).distinct()
    return m.select(
        "run_month",
        F.col("run_month").alias("first_day"),
        F.last_day("run_month").alias("last_day"),
        F.add_months("run_month", 1).alias("next_month"),
    )


def event_name(spark: SparkSession, root: str) -> DataFrame:
    return EV.event_names(_f(spark, root).calendar)


def valid_time(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return E.valid_times(f.inputs.ensemble_fields)


# ensemble maths --------------------------------------------------------------

def rate_to_mm(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return E.to_mm(f.cells).select(
        "grid_id", "stream", "init_date", "member", "forecast_month", "x", "y", "mm"
    )


def rolling_3m(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return E.rolling_3m(E.to_mm(f.cells)).select(
        "grid_id", "stream", "init_date", "member", "forecast_month", "x", "y", "mm3"
    )


def cell_tercile(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).terciles


def approx_cell_tercile(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_cell_tercile(_f(spark, root).model)


def tercile_probability(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).probability


def drought_extent(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    s = f.settings.select("country", "p_min")
    g = f.domains.select("grid_id", "country")
    p = f.probability.join(g, "grid_id").join(s, "country")
    return p.select(
        "grid_id", "init_date", "forecast_month", "x", "y",
        F.when(F.col("probability") > F.col("p_min"), 1).otherwise(0).alias("extent"),
    )


def climatology_mean(spark: SparkSession, root: str) -> DataFrame:
    return E.climatology_mean(_f(spark, root).model)


def ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    return E.ensemble_mean(_f(spark, root).model)


def member_anomaly(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return E.member_anomaly(f.model, E.climatology_mean(f.model)).select(
        "grid_id", "init_date", "member", "forecast_month", "x", "y", "anomaly"
    )


def negative_anomaly_flag(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    anom = E.member_anomaly(f.model, E.climatology_mean(f.model))
    return E.negative_anomaly_flag(anom, f.members)


def below_average_extent(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return E.below_average_extent(E.ensemble_mean(f.model), E.climatology_mean(f.model))


# areas and regional statistics ----------------------------------------------

def region_bounds(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).region_boxes


def request_area(spark: SparkSession, root: str) -> DataFrame:
    b = _f(spark, root).region_boxes.where(F.col("climate_region_code") == 0)
    return b.select(
        "country",
        trunc_toward_zero(F.col("north") + 1).alias("north"),
        trunc_toward_zero(F.col("west") - 1).alias("west"),
        trunc_toward_zero(F.col("south") - 1).alias("south"),
        trunc_toward_zero(F.col("east") + 1).alias("east"),
    )


def slice_bbox(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    boxes = f.region_boxes.where(F.col("climate_region_code") == 0).drop("climate_region_code")
    cells = G.coarse_cells(f.domains).where(F.col("grid_id") == F.concat(F.lit("E-"), F.col("country")))
    return S.cells_in_box(cells, boxes, ["country"], wrap=False).select("country", "x", "y", "lon", "lat")


def subset_region(spark: SparkSession, root: str) -> DataFrame:
    rc = _f(spark, root).region_cells
    return rc.select(
        "country", "climate_region_code", "grid_id", "x", "y",
        (F.pmod(F.col("lon") + 180, F.lit(360.0)) - 180).alias("lon_out"), "lat",
    )


def select_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """What each run reads: its month's forecast, and 30 years of the same calendar month, inside the requested area."""
    f = _f(spark, root)
    area = request_area(spark, root)
    runs = f.runs.select("country", "run_month")
    grids = f.domains.where(F.col("grid_id") == F.concat(F.lit("E-"), F.col("country")))
    # Fields of other months, and values outside the area, are left out before values become rows.
    wanted = SomeMonths(f, runs.withColumnRenamed("run_month", "init_date")).accepted.where(F.col("forecast_month").between(1, 6))
    cells = I.explode_cells(I.crop_fields(wanted, I.index_ranges(grids, area)), grids)
    cells = cells.join(grids.select("grid_id", "country"), "grid_id").withColumn("month", F.month("init_date"))
    chosen = cells.join(runs.withColumn("month", F.month("run_month")), ["country", "month"]).join(area, "country")
    past = (F.col("stream") == "hindcast") & F.year("init_date").between(1991, 2020)
    in_time = past | ((F.col("stream") == "forecast") & (F.col("init_date") == F.col("run_month")))
    in_area = F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north"))
    return chosen.where(in_time & in_area).select(
        "country", "run_month", "stream", "init_date", "member", "forecast_month", "x", "y", "tprate"
    )


def regional_mean(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).regional_series


def centre_hindcast(spark: SparkSession, root: str) -> DataFrame:
    return R.centre_hindcast(_f(spark, root).regional_series)


def regional_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).regional_thresholds


def member_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).member_anomalies


def _anoms_with_thresholds(f: Forecasts) -> DataFrame:
    j = R.with_thresholds(f.member_anomalies, f.regional_thresholds)
    return j.join(f.settings.select("country", "p_min"), "country")


def regional_member_trigger(spark: SparkSession, root: str) -> DataFrame:
    return R.regional_member_trigger(_anoms_with_thresholds(_f(spark, root)))


def share_below(spark: SparkSession, root: str) -> DataFrame:
    return R.share_below(_anoms_with_thresholds(_f(spark, root)))


# grids and covers ------------------------------------------------------------

def upsample_nearest(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return G.upsample_nearest(f.probability, f.domains, f.factor)


def georeference(spark: SparkSession, root: str) -> DataFrame:
    return G.georeference(_f(spark, root).domains)


def _cover_out(df: DataFrame) -> DataFrame:
    return df.select("country", "pcode", F.col("i").alias("xf"), F.col("j").alias("yf"))


def cover_centre(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    z = f.zones.select("country", "pcode", "geometry")
    return _cover_out(S.cover_centre(z, f.fine_cover_grid, ["pcode"]))


def cover_touched(spark: SparkSession, root: str) -> DataFrame:
    return _cover_out(_f(spark, root).zone_touched)


def clip_raster(spark: SparkSession, root: str, invert: bool = False) -> DataFrame:
    """Probabilities inside each country's outline, cropped to it; with `invert`, those outside, uncropped."""
    if not invert:
        return probability_layers(spark, root).drop("extent")
    f = _f(spark, root)
    return G.outside_outlines(G.upsample_nearest(f.probability, f.domains, f.factor), f.fine, f.outline_centre)


def probability_layers(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).layers()


def stack_layers(spark: SparkSession, root: str) -> DataFrame:
    return G.stack_layers(probability_layers(spark, root))


def extent_shapes(spark: SparkSession, root: str) -> DataFrame:
    return G.extent_runs(probability_layers(spark, root))


def cumulative_extent(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    cum = G.coarse_cumulative_extent(f.coarse_values, f.baseline)
    return G.cumulative_extent_cells(f.window_cells, cum)


def clip_zones(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    st = f.admin_stats()
    probs = Z.sorted_probs(f.admin_values, ["pcode"])
    j = st.join(probs, ["country", "pcode", "init_date", "forecast_month"])
    return j.select("country", "pcode", "init_date", "lead_time", "n_touched", "window_cells", "n_above", "probs")


def zonal_likelihood(spark: SparkSession, root: str) -> DataFrame:
    st = _f(spark, root).admin_stats()
    return st.select("country", "pcode", "init_date", "lead_time", "likelihood")


def zonal_trigger(spark: SparkSession, root: str) -> DataFrame:
    st = _f(spark, root).admin_stats()
    return st.select("country", "pcode", "init_date", "lead_time", "share", "triggered")


def _admin_stats_levels(f: Forecasts) -> DataFrame:
    s = f.settings.select("country", "alert_by", "config_levels")
    return f.admin_stats().join(s, "country")


def alert_by_probability(spark: SparkSession, root: str) -> DataFrame:
    st = _admin_stats_levels(_f(spark, root))
    return st.select(
        "pcode", "init_date", "lead_time",
        A.by_probability(F.col("likelihood"), F.col("config_levels")).alias("alert_class"),
    )


def alert_by_trigger(spark: SparkSession, root: str) -> DataFrame:
    st = _admin_stats_levels(_f(spark, root))
    return st.select(
        "pcode", "init_date", "lead_time",
        A.by_trigger(F.col("triggered"), F.col("config_levels")).alias("alert_class"),
    )


def any_triggered(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    levels = f.settings.select("country", F.explode("admin_levels").alias("adm_level"))
    st = f.admin_stats().join(levels, ["country", "adm_level"])
    return st.groupBy("country", "init_date").agg(
        F.bool_or(F.col("triggered") == 1).alias("any_triggered"),
        F.count_if(F.col("triggered") == 1).alias("n_triggered"),
    )


def affected_population_cells(spark: SparkSession, root: str) -> DataFrame:
    return FP.affected_population_cells(_f(spark, root)).drop("scenario")


def zonal_sum(spark: SparkSession, root: str) -> DataFrame:
    return FP.zonal_sum(_f(spark, root)).drop("scenario")


def attach_population(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    trig = f.admin_stats().select("country", "pcode", "init_date", "lead_time", "scenario", "triggered")
    sums = FP.zonal_sum(f)
    return FP.attach_population(trig, sums).select(
        "pcode", "init_date", "lead_time", "pop_affected", "pop_affected_perc"
    )


# forecasts ----------------------------------------------------------------------

def region_zones(spark: SparkSession, root: str) -> DataFrame:
    return _f(spark, root).region_zones.select("country", "climate_region_code", "adm_level", "pcode")


def region_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Region forecasts of all inits; those of effective runs are saved as monthly snapshots."""
    r = Runs(_f(spark, root))
    r.save_snapshots(r.runs, ("region",))
    return FP.region_forecast(r.f).drop("scenario")


def fan_out_admin(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    return FP.fan_out_admin(f, FP.region_forecast(f)).drop("scenario")


def admin_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Admin forecasts of all inits; those of effective runs are saved as monthly snapshots."""
    r = Runs(_f(spark, root))
    r.save_snapshots(r.runs)
    return FP.admin_forecast(r.f).drop("scenario")


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Admin triggers under the configured and every what-if scenario's thresholds."""
    f = _f(spark, root)
    inits = f.forecast_inits.select("country", "init_date")
    # Every init is judged under every scenario: their product is what is asked for.
    over = inits.crossJoin(f.inputs.scenario_thresholds.select("scenario", "p_min_grid", "p_min_admin"))
    # Without overrides, the configured thresholds apply.
    none = F.lit(None).cast("double")
    over = over.unionByName(
        inits.select("*", F.lit(BASELINE).alias("scenario"), none.alias("p_min_grid"), none.alias("p_min_admin"))
    )
    thr = f.thresholds(over)
    keys = FP.admin_forecast(f, with_population=False).select("adm_level", "pcode", "init_date", "lead_time").distinct()
    st = Z.curve_triggers(f.admin_curves, thr, ["pcode"]).join(f.zones.select("pcode", "adm_level"), "pcode")
    st = st.join(keys, ["adm_level", "pcode", "init_date", "lead_time"])
    return st.groupBy("scenario", "country", "init_date", "lead_time", "adm_level").agg(
        F.count(F.lit(1)).alias("n_units"), F.count_if(F.col("triggered") == 1).alias("n_triggered")
    )


# runs, history and messages --------------------------------------------------------

def record_id(spark: SparkSession, root: str) -> DataFrame:
    r = Runs(_f(spark, root))
    a = r.admin_rows.select(
        F.lit("admin").alias("kind"), "country", "run_month", F.col("pcode").alias("code"), "lead_time", "adm_level",
        H.record_id(F.col("pcode"), F.col("run_ts"), F.col("lead_time")).alias("record_id"),
    )
    g = r.region_rows.select(
        F.lit("region").alias("kind"), "country", "run_month", F.col("climate_region_code").cast("string").alias("code"),
        "lead_time", "adm_level",
        H.record_id(F.col("climate_region_code").cast("string"), F.col("run_ts"), F.col("lead_time")).alias("record_id"),
    )
    return a.unionByName(g)


def save_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write region and admin snapshots partitioned by country and run month; return the store."""
    r = Runs(_f(spark, root))
    r.save_snapshots(r.runs)
    columns = ["kind", "record_id", "country", "run_month", "run_ts", "request_id"]
    return r.stored("region").select(*columns).unionByName(r.stored("admin").select(*columns))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored admin record; ``history.filter_history`` narrows them."""
    return H.filter_history(Runs(_f(spark, root)).snapshots["admin"]).select(
        "record_id", "country", "run_ts", "adm_level", "pcode", "lead_time", "climate_region_code", "triggered",
        "alert_class",
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    h = H.latest_snapshot(read_history(spark, root))
    return h.select("record_id", "country", "run_ts", "pcode", "lead_time", "triggered")


def upsert_units(spark: SparkSession, root: str) -> DataFrame:
    """Merge every forecast request into the stored units in write order, the last write per key winning.

    Units that only earlier requests produced stay, also those of earlier calls.
    """
    f = _f(spark, root)
    req = f.inputs.run_requests.dropDuplicates(["request_id"]).where(C.has_stage(F.col("stages"), "forecast"))
    req = req.withColumn("run_month", T.parse_month(F.col("run_month")))
    sc = f.inputs.scenario_thresholds
    o = req.select("country", F.col("run_month").alias("init_date"), "scenario").distinct().join(
        sc, "scenario", "left"
    ).select(
        "country", "init_date", F.coalesce("scenario", F.lit(BASELINE)).alias("scenario"), "p_min_grid", "p_min_admin"
    )
    admin = FP.admin_forecast(f, f.thresholds(o), with_population=False)
    writes = req.select(
        "country", F.col("run_month").alias("init_date"), "request_id", "requested_ts",
        F.coalesce("scenario", F.lit(BASELINE)).alias("scenario"),
    ).join(admin, ["country", "init_date", "scenario"])
    rows = writes.select(
        "country", F.col("init_date").alias("run_month"), "adm_level", "pcode", "lead_time",
        "requested_ts", "request_id", "triggered", "likelihood",
    )
    keys = ["country", "run_month", "adm_level", "pcode", "lead_time"]
    path = f"{store_root(spark, root)}/units"
    H.merge_stored(rows, path, MONTH, keys, ["requested_ts", "request_id"])
    return sinks.read_partitions(spark, path, MONTH, rows.schema).select(*keys, "request_id", "triggered", "likelihood")


def filter_units(spark: SparkSession, root: str) -> DataFrame:
    f = _f(spark, root)
    runs = f.runs.select("country", "run_month")
    pc = f.inputs.region_mapping.select("country", F.trim("adm2_pcode").alias("pcode")).distinct()
    req = runs.join(pc, "country").withColumn("lead_time", F.explode(F.sequence(F.lit(0), F.lit(5))))
    a = FP.admin_forecast(f, with_population=False).where(F.col("adm_level") == 2).select(
        "country", F.col("init_date").alias("run_month"), "pcode", "lead_time", "triggered", "alert_class",
        F.lit(True).alias("found"),
    )
    j = req.join(a, ["country", "run_month", "pcode", "lead_time"], "left")
    return j.select(
        "country", "run_month", "pcode", "lead_time", F.coalesce("found", F.lit(False)).alias("found"),
        "triggered", "alert_class",
    )


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    r = Runs(_f(spark, root))
    a = r.admin_rows
    per_level = a.groupBy("country", "run_month", "adm_level").agg(F.array_sort(F.collect_set("pcode")).alias("pcodes"))
    levels = a.groupBy("country", "run_month").agg(F.array_sort(F.collect_set("adm_level")).alias("levels"))
    reg = r.region_rows.groupBy("country", "run_month").agg(
        F.array_sort(F.collect_set("climate_region_code")).alias("region_codes"),
        F.array_sort(F.collect_set("lead_time")).alias("leads"),
    )
    return per_level.join(levels, ["country", "run_month"]).join(reg, ["country", "run_month"], "left").select(
        "country", "run_month", "adm_level", "pcodes", "region_codes", "leads", "levels"
    )


def event_status(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).status


def expected_events(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).expected


def preseason_month(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).preseason


def preseason_fallback(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).fallback.select(
        "country", "climate_region_code", "run_month", "lead_time", "preseason_triggered"
    )


def active_events(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).active.select(
        "country", "climate_region_code", "run_month", "lead_time", "season", "event_name"
    )


def portal_trigger(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).admin_portal.select("adm_level", "pcode", "init_date", "lead_time", "forecast_trigger")


def exposure_rows(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).exposure_rows


def empty_exposure(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).empty_exposure


def exposure_payloads(spark: SparkSession, root: str) -> DataFrame:
    return Runs(_f(spark, root)).payloads


def write_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Write the outbox partitioned by country and run month; return what was written."""
    r = Runs(_f(spark, root))
    out = EV.outbox_rows(r.payloads, r.send_runs, r.runs)
    path = f"{store_root(spark, root)}/outbox"
    sinks.write_partitions(out, path, MONTH, r.runs)
    return sinks.read_partitions(spark, path, MONTH).select("country", "run_month", "endpoint", "body")


def exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages of every run that sends, written to the outbox along with its probability layers."""
    r = Runs(_f(spark, root))
    report = keep(r.report)
    sinks.write_partitions(EV.outbox_rows(report, r.send_runs, r.runs), f"{store_root(spark, root)}/outbox", MONTH, r.runs)
    _rain_layers(r)
    return report.drop("disasterType", "date")


def write_raster_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's layers as raster tiles partitioned by country and month."""
    f = _f(spark, root)
    path = f"{store_root(spark, root)}/layers"
    sinks.write_partitions(_run_tiles(f, f.runs), path, MONTH, f.runs)
    return sinks.read_partitions(spark, path, MONTH).select(
        "country", "run_month", "layer", "lead_time", "west", "south", "fdx", "fdy", "width", "height", "vals"
    )


def _run_tiles(f: Forecasts, runs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    runs = runs.select("country", F.col("run_month").alias("init_date"), "run_month")
    layers = f.layer_arrays(thresholds)
    return G.raster_tiles(layers, f.fine).join(runs, ["country", "init_date"]).drop("init_date")


def publish_probability(spark: SparkSession, root: str) -> DataFrame:
    """Write the probability layers of leads 0 to 3 to the outbox as the portal's rainfall product."""
    return _rain_layers(Runs(_f(spark, root)))


def _rain_layers(r: Runs) -> DataFrame:
    t = _run_tiles(r.f, r.send_runs).where((F.col("layer") == "probability") & F.col("lead_time").between(0, 3))
    t = t.select("country", "run_month", F.lit("rain_rp").alias("layer"), "lead_time", "width", "height", "vals")
    return _written(r.f, "outbox_layers", t, "country", "run_month")


# validation and whole-month jobs -------------------------------------------------

def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write a report of every input problem that would stop a country's run: ``country, kind, detail``."""
    f = _f(spark, root)
    cfg = f.inputs.country_config
    out = [
        cfg.where(~F.col("model").isin(list(C.MODEL_WINDOWS))).select(
            "country", F.lit("unknown_model").alias("kind"), F.col("model").alias("detail")
        ),
        cfg.where(~F.col("alert_mode").isin(list(C.ALERT_MODES))).select(
            "country", F.lit("unknown_alert_mode").alias("kind"), F.col("alert_mode").alias("detail")
        ),
    ]
    mp = f.inputs.region_mapping
    bnd = f.inputs.boundaries.select(F.col("pcode").alias("adm2_pcode")).distinct()
    out.append(
        mp.join(bnd, "adm2_pcode", "left_anti").select(
            "country", F.lit("region_without_polygon").alias("kind"), F.col("adm2_pcode").alias("detail")
        )
    )
    regions = mp.select("country", "climate_region_code").distinct()
    have = f.calendar.select("country", "climate_region_code", "month").distinct()
    out.append(
        regions.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(have, ["country", "climate_region_code", "month"], "left_anti")
        .select(
            "country", F.lit("missing_calendar_month").alias("kind"),
            F.concat_ws(":", F.col("climate_region_code").cast("string"), F.col("month").cast("string")).alias("detail"),
        )
    )
    req = f.inputs.run_requests.select("country", "run_month").distinct()
    out.append(
        req.join(cfg.select("country"), "country", "left_anti").select(
            "country", F.lit("request_without_config").alias("kind"), F.lit("").alias("detail")
        )
    )
    fields = (
        f.inputs.ensemble_fields.where(F.col("stream") == "forecast")
        .select("grid_id", F.date_format("init_date", "yyyy-MM").alias("run_month"))
        .distinct()
    )
    r2 = req.withColumn("grid_id", F.concat(F.lit("E-"), F.col("country"))).withColumn(
        "run_month", F.date_format(T.parse_month(F.col("run_month")), "yyyy-MM")
    )
    out.append(
        r2.join(fields, ["grid_id", "run_month"], "left_anti").select(
            "country", F.lit("request_without_fields").alias("kind"), F.col("run_month").alias("detail")
        )
    )
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return _written(f, "violations", res.distinct(), "kind")


def monthly_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly job for every effective run, scenario thresholds applied.

    Validates inputs, writes layers, snapshots and the outbox under the store,
    and records each finished run. Runs already finished with the same request
    are left out before any forecast is made; look-backs read their snapshots.
    """
    f = _f(spark, root)
    base = store_root(spark, root)
    validate_inputs(spark, root)
    key, done_path = ["country", "run_month"], f"{base}/runs_done"
    todo = f.runs
    if sinks.exists(spark, done_path):
        todo = todo.join(spark.read.parquet(done_path), [*key, "request_id"], "left_anti")
    todo = keep(todo)
    if not todo.isEmpty():
        r = Runs(f, scenario_runs=True, runs=todo)
        regions, admin = (r.snapshots[kind].join(r.forecast_runs.select(*key, "request_id"), [*key, "request_id"], "left_semi") for kind in ("region", "admin"))
        sinks.write_partitions(_run_tiles(f, r.forecast_runs, r.thresholds), f"{base}/monthly/layers", key, todo)
        payloads = keep(r.report)
        sinks.write_partitions(EV.outbox_rows(payloads, r.send_runs, r.runs), f"{base}/monthly/outbox", key, todo)
        counts = [
            regions.groupBy(*key).agg(F.count("*").alias("n_regions")),
            admin.groupBy(*key).agg(F.count("*").alias("n_admin"), F.count_if(F.col("triggered") == 1).alias("n_triggered")),
            payloads.groupBy(F.col("countryCodeISO3").alias("country"), "run_month").agg(F.count("*").alias("n_messages")),
        ]
        finished = todo.select(*key, "request_id")
        for count in counts:
            finished = finished.join(count, key, "left")
        finished.fillna(0).write.mode("append").parquet(done_path)
    latest = f.runs.select(*key, "request_id")
    done = spark.read.parquet(done_path).join(latest, [*key, "request_id"], "left_semi").dropDuplicates(key)
    return done.select(*key, "n_regions", "n_admin", "n_triggered", "n_messages")


def stream_ensemble_fields(spark: SparkSession, root: str) -> DataFrame:
    """Ingest field messages as a stream to the end of what has arrived; return the accepted fields.

    The checkpoint with the state per field lies in the store area, so a rerun
    goes on after the last committed batch.
    """
    session.configure(spark)
    base = f"{store_root(spark, root)}/stream-by-month"
    # A pattern matches a table of many files and a single file alike.
    messages = spark.readStream.schema(INPUTS["ensemble_fields"]).parquet(f"{root.rstrip('/')}/[e]nsemble_fields.parquet")
    SF.start(messages, f"{base}/fields", f"{base}/checkpoint").awaitTermination()
    return SF.accepted(spark, f"{base}/fields")


def season_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the runs month by month so each look-back reads snapshots saved before it.

    What doesn't depend on earlier months is worked out for all of them at once:
    forecasts and expected events before the months are replayed, messages after.
    A month itself only looks back, saves its snapshot and is marked finished, so a
    restart goes on after the last finished month. The loop walks the list of run
    months, a short list of dates.
    """
    f = _f(spark, root)
    base = f"{store_root(spark, root)}/replay"
    store, looked_back, report = f"{base}/snapshots", f"{base}/preseason", f"{base}/report"
    key, r = ["country", "run_month"], Runs(f)
    requests = F.xxhash64(F.sort_array(F.collect_list(F.struct("country", "request_id"))))
    asked = r.runs.groupBy("run_month").agg(requests.alias("requests")).orderBy("run_month").collect()
    month_schema = "run_month date, requests long"

    def open_months(log: str) -> list:
        """Months from the first one that the log lacks for its present requests; later ones look back at it."""
        done = {tuple(row) for row in spark.read.schema(month_schema).parquet(log).collect()} if sinks.exists(spark, log) else set()
        return asked[next((i for i, row in enumerate(asked) if tuple(row) not in done), len(asked)) :]

    todo = open_months(f"{base}/done")
    if todo:
        run_keys, expected = keep(r.runs.select(*key)), keep(r.expected)
        preseason = keep(EV.preseason_months(expected, f.calendar))
        snapshots = keep(r.region_rows.where(C.has_stage(F.col("stages"), "forecast")))
    for month, signature in todo:
        own = F.col("run_month") == F.lit(month)
        runs = run_keys.where(own)
        stored = sinks.read_partitions(spark, store, key, snapshots.schema) if sinks.exists(spark, store) else snapshots
        seen = EV.preseason_fallback(expected.where(own), preseason.where(own), stored.where(F.col("run_month") < F.lit(month)))
        sinks.write_partitions(seen, looked_back, key, runs)
        sinks.write_partitions(snapshots.where(own), store, key, runs)
        finished = spark.range(0, 1, 1, 1).select(F.lit(month).alias("run_month"), F.lit(signature).alias("requests"))
        finished.write.mode("append").parquet(f"{base}/done")

    unsent = open_months(f"{base}/reported")
    if unsent:
        late = F.col("run_month") >= F.lit(unsent[0].run_month)
        active = keep(EV.active_events(sinks.read_partitions(spark, looked_back, key).where(late), r.status, r.names))
        send = r.send_runs.where(late)
        rows = EV.exposure_rows(active, r.members, r.admin_portal, r.levels).unionByName(EV.empty_exposure(send, active, r.members, r.levels, f.calendar))
        sent = send.select(F.col("country").alias("countryCodeISO3"), "run_month")
        messages = EV.exposure_payloads(rows, r.runs).join(sent, ["countryCodeISO3", "run_month"], "left_semi")
        sinks.write_partitions(messages, report, ["run_month"], r.runs.where(late))
        spark.createDataFrame(unsent, month_schema).write.mode("append").parquet(f"{base}/reported")
    return sinks.read_partitions(spark, report, ["run_month"]).select(
        "countryCodeISO3", "run_month", "leadTime", "dynamicIndicator", "adminLevel", "exposurePlaceCodes", "eventName"
    )
