"""The intermediate tables that forecast jobs share, built when first asked for.

Tables that several products read are written once for a given state of the
input tables. Later jobs over the same inputs read them; changed inputs get
tables of their own.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell import __version__, session
from dryspell.operators import deliveries as D
from dryspell.operators import ensemble as E
from dryspell.operators import grid as G
from dryspell.operators import regional as R
from dryspell.operators import spatial as S
from dryspell.operators import zonal as Z
from dryspell.plans.upkeep import maintained
from dryspell.sources import boundaries as B
from dryspell.sources import config as C
from dryspell.sources import ensemble as I
from dryspell.sources import sinks
from dryspell.sources.sinks import keep
from dryspell.sources.tables import Inputs, state

BASELINE = "baseline"

# Input tables that the shared tables are made from.
RAIN = ("ensemble_fields", "domains", "country_config")
AREAS = ("domains", "boundaries")
FORECAST = (*RAIN, "boundaries", "region_mapping")
PRODUCTS = (*FORECAST, "population_tiles")


class Forecasts:
    """Shared tables of a multi-country forecast job over one input folder."""

    def __init__(self, spark: SparkSession, root: str, factor: int = 10):
        self.spark = spark
        self.inputs = Inputs(spark, root)
        self.factor = factor
        self._states: dict[str, str] = {}
        self._parts: dict[tuple, Forecasts] = {}

    def shared(self, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """The table `name` made from the input `tables` as they are now, built unless it exists.

        Each attempt writes a folder of its own and only finished ones are read,
        so jobs that run at the same time don't disturb each other.
        """
        folder = self.folder(name, tables)
        path = sinks.finished(self.spark, folder)
        if path is None:
            path = f"{folder}/{uuid.uuid4().hex}"
            # Rows may hold long arrays, and readers take up to a block of rows at once.
            build().write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def folder(self, name: str, tables: tuple[str, ...]) -> str:
        """Where the table `name` is, for the input `tables` as they are now."""
        for table in tables:
            if table not in self._states:
                self._states[table] = state(self.spark, self.inputs.root, table)
        made_from = [__version__, str(self.factor), *(self._states[table] for table in tables)]
        tag = hashlib.sha256("\n".join(made_from).encode()).hexdigest()[:16]
        return f"{session.shared_dir(self.spark)}/dryspell-shared/{name}-{tag}"

    def monthly(self, name: str, build: Callable[[Forecasts], DataFrame]) -> DataFrame:
        """The table `name` of every country and forecast month, of which only outdated months are built anew.

        ``build`` makes it from a job over those months. Other inputs than fields
        concern every month.
        """
        return maintained(self, self.folder(name, tuple(table for table in PRODUCTS if table != "ensemble_fields")), build)

    def some_months(self, months: list[tuple]) -> Forecasts:
        """The same job over the given countries' months."""
        key = tuple(sorted(months))
        if key not in self._parts:
            self._parts[key] = SomeMonths(self, self.spark.createDataFrame(months, "country string, init_date date"))
        return self._parts[key]

    # configuration -----------------------------------------------------
    @cached_property
    def settings(self) -> DataFrame:
        return C.country_settings(self.inputs.country_config)

    @cached_property
    def domains(self) -> DataFrame:
        return self.inputs.domains

    @cached_property
    def calendar(self) -> DataFrame:
        return C.calendar_entries(self.inputs.season_calendar)

    @cached_property
    def runs(self) -> DataFrame:
        return C.effective_runs(self.inputs.run_requests)

    @cached_property
    def regions(self) -> DataFrame:
        return C.climate_regions(self.inputs.region_mapping)

    # ensemble ------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        """All field messages without their values: read once to tell which of them count."""
        return self.shared("messages", ("ensemble_fields",), lambda: I.messages(self.inputs.ensemble_fields))

    @cached_property
    def marks(self) -> DataFrame:
        grids = self.domains.where("kind = 'ensemble'")
        return self.shared("marks", ("ensemble_fields", "domains"), lambda: D.forecast_marks(self.messages, grids))

    @cached_property
    def accepted(self) -> DataFrame:
        return I.accepted_fields(self.inputs.ensemble_fields, I.truncated_keys(self.messages))

    @cached_property
    def cells(self) -> DataFrame:
        return I.explode_cells(self.accepted, self.domains)

    @cached_property
    def model_groups(self) -> DataFrame:
        """Model rainfall, stored together as terciles and probabilities need it: these exchange no values."""
        return self.shared("model_groups", RAIN, lambda: E.model_groups(E.model_rows(self.accepted, self.settings, self.domains)))

    @cached_property
    def model_rows(self) -> DataFrame:
        return E.grouped_rows(self.model_groups)

    @cached_property
    def model(self) -> DataFrame:
        """Model rainfall by cell."""
        return E.model_cells(self.model_rows)

    @cached_property
    def terciles(self) -> DataFrame:
        return self.shared("terciles", RAIN, lambda: E.cell_tercile(self.model_groups))

    @cached_property
    def members(self) -> DataFrame:
        return self.shared("members", ("ensemble_fields",), lambda: E.forecast_members(self.accepted))

    @cached_property
    def probability(self) -> DataFrame:
        return self.shared("probability", RAIN, lambda: E.tercile_probability(self.model_groups, self.terciles, self.members))

    @cached_property
    def forecast_inits(self) -> DataFrame:
        g = self.domains.select("grid_id", "country")
        return self.members.join(g, "grid_id").select("country", "grid_id", "init_date")

    def thresholds(self, overrides: DataFrame | None = None) -> DataFrame:
        """``country, init_date, scenario, p_grid, p_admin, area_min`` per forecast init.

        ``overrides`` (``country, init_date, scenario, p_min_grid, p_min_admin``)
        replaces the configured threshold where given; without it, the
        configured thresholds under the scenario name 'baseline'.
        """
        s = self.settings.select("country", "p_min", "area_min")
        base = self.forecast_inits.join(s, "country")
        if overrides is None:
            return base.select(
                "country", "init_date", F.lit(BASELINE).alias("scenario"),
                F.col("p_min").alias("p_grid"), F.col("p_min").alias("p_admin"), "area_min",
            )
        o = overrides.select("country", "init_date", "scenario", "p_min_grid", "p_min_admin")
        return base.join(o, ["country", "init_date"]).select(
            "country", "init_date", "scenario",
            F.coalesce("p_min_grid", "p_min").alias("p_grid"),
            F.coalesce("p_min_admin", "p_min").alias("p_admin"),
            "area_min",
        )

    @cached_property
    def baseline(self) -> DataFrame:
        return self.thresholds()

    # zones and grids -----------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        return B.clean_zones(self.inputs.boundaries)

    @cached_property
    def outline_boxes(self) -> DataFrame:
        out = self.zones.where(F.col("adm_level") == 0)
        return B.zone_boxes(out, ["country"])

    @cached_property
    def fine(self) -> DataFrame:
        return S.fine_grids(self.domains, self.factor)

    @cached_property
    def fine_cover_grid(self) -> DataFrame:
        return S.as_cover_grid(self.fine)

    @cached_property
    def outline_centre(self) -> DataFrame:
        out = self.zones.where(F.col("adm_level") == 0).select("country", "geometry")
        return S.cover_centre(out.withColumn("zone", F.col("country")), self.fine_cover_grid, ["zone"]).drop("zone")

    @cached_property
    def window_cells(self) -> DataFrame:
        return self.shared("window_cells", AREAS, lambda: G.window_cells(self.fine, self.outline_boxes, self.outline_centre))

    @cached_property
    def coarse_values(self) -> DataFrame:
        return self.monthly("coarse_values", lambda job: G.coarse_values(job.probability, job.domains))

    def layers(self, thresholds: DataFrame | None = None) -> DataFrame:
        return G.probability_layers(self.window_cells, self.coarse_values, thresholds or self.baseline)

    def layer_arrays(self, thresholds: DataFrame | None = None) -> DataFrame:
        return G.layer_arrays(self.window_cells, self.coarse_values, thresholds or self.baseline, self.fine)

    @cached_property
    def admin_zones(self) -> DataFrame:
        return self.zones.where(F.col("adm_level") > 0).select("country", "pcode", "adm_level", "geometry")

    @cached_property
    def zone_touched(self) -> DataFrame:
        z = self.zones.select("country", "pcode", "geometry")
        return self.shared("zone_touched", AREAS, lambda: S.cover_touched(z, self.fine_cover_grid, ["pcode"]))

    @cached_property
    def admin_touched(self) -> DataFrame:
        """Touched fine cells of every zone (outline, level 1 and level 2)."""
        return self.zone_touched

    @cached_property
    def admin_weights(self) -> DataFrame:
        return self.shared("admin_weights", AREAS, lambda: Z.zone_weights(self.admin_touched, self.window_cells, ["pcode"]))

    @cached_property
    def admin_windows(self) -> DataFrame:
        return self.shared("admin_windows", AREAS, lambda: Z.zone_windows(self.admin_touched, self.window_cells, ["pcode"]))

    @cached_property
    def admin_values(self) -> DataFrame:
        return Z.zone_values(self.admin_weights, self.coarse_values, ["pcode"])

    def admin_stats(self, thresholds: DataFrame | None = None) -> DataFrame:
        """Per zone (any level), lead and scenario: likelihood, area share, trigger."""
        if thresholds is None:
            return self.admin_stats_baseline
        st = Z.zonal_stats(self.admin_values, self.admin_windows, thresholds, ["pcode"])
        return st.join(self.zones.select("pcode", "adm_level"), "pcode")

    @cached_property
    def admin_stats_baseline(self) -> DataFrame:
        st = Z.zonal_stats(self.admin_values, self.admin_windows, self.baseline, ["pcode"])
        return self.shared("admin_stats_baseline", FORECAST, lambda: st.join(self.zones.select("pcode", "adm_level"), "pcode"))

    @cached_property
    def admin_curves(self) -> DataFrame:
        return self.monthly("admin_curves", lambda job: Z.threshold_curves(job.admin_values, job.admin_windows, ["pcode"]))

    # regions -------------------------------------------------------------
    @cached_property
    def region_zones(self) -> DataFrame:
        """Region members that exist as zones of the same level."""
        m = C.region_members(self.regions)
        z = self.zones.select("country", "adm_level", "pcode")
        return m.join(z, ["country", "adm_level", "pcode"], "inner")

    @cached_property
    def region_touched(self) -> DataFrame:
        rz = self.region_zones.where(F.col("adm_level") == 2).select("country", "climate_region_code", "pcode")
        t = self.admin_touched.join(rz, ["country", "pcode"])
        return t.select("country", "climate_region_code", "i", "j").distinct()

    @cached_property
    def region_weights(self) -> DataFrame:
        return self.shared("region_weights", FORECAST, lambda: Z.zone_weights(self.region_touched, self.window_cells, ["climate_region_code"]))

    @cached_property
    def region_windows(self) -> DataFrame:
        return self.shared("region_windows", FORECAST, lambda: Z.zone_windows(self.region_touched, self.window_cells, ["climate_region_code"]))

    @cached_property
    def region_values(self) -> DataFrame:
        return Z.zone_values(self.region_weights, self.coarse_values, ["climate_region_code"])

    def region_stats(self, thresholds: DataFrame | None = None) -> DataFrame:
        """Regions use the grid threshold for the area share."""
        if thresholds is None:
            return self.region_stats_baseline
        thr = thresholds.withColumn("p_admin", F.col("p_grid"))
        return Z.zonal_stats(self.region_values, self.region_windows, thr, ["climate_region_code"])

    @cached_property
    def region_stats_baseline(self) -> DataFrame:
        thr = self.baseline.withColumn("p_admin", F.col("p_grid"))
        return self.shared("region_stats_baseline", FORECAST, lambda: Z.zonal_stats(self.region_values, self.region_windows, thr, ["climate_region_code"]))

    @cached_property
    def region_boxes(self) -> DataFrame:
        """Bounding boxes of regions (their level-2 zones) and of outlines (code 0)."""
        m = self.inputs.region_mapping.select(
            "country", "climate_region_code", F.trim("adm2_pcode").alias("pcode")
        ).distinct()
        z2 = self.zones.where(F.col("adm_level") == 2).select("country", "pcode", "geometry")
        rz = m.join(z2, ["country", "pcode"])
        pts = B.zone_vertices(rz, ["country", "climate_region_code"])
        reg = pts.groupBy("country", "climate_region_code").agg(
            F.min("lon").alias("west"), F.min("lat").alias("south"),
            F.max("lon").alias("east"), F.max("lat").alias("north"),
        )
        out = self.outline_boxes.select(
            "country", F.lit(0).alias("climate_region_code"), "west", "south", "east", "north"
        )
        return reg.unionByName(out)

    @cached_property
    def region_cells(self) -> DataFrame:
        """Coarse cells of each region's box, longitudes compared modulo 360."""
        boxes = self.region_boxes.where(F.col("climate_region_code") != 0)
        cells = G.coarse_cells(self.domains)
        return S.cells_in_box(cells, boxes, ["country"], wrap=True).select(
            "country", "climate_region_code", "grid_id", "x", "y", "lon", "lat"
        )

    @cached_property
    def regional_series(self) -> DataFrame:
        return self.shared("regional_series", FORECAST, lambda: R.regional_mean(self.model_rows, self.region_cells))

    @cached_property
    def regional_thresholds(self) -> DataFrame:
        return self.shared("regional_thresholds", FORECAST, lambda: R.regional_thresholds(R.centre_hindcast(self.regional_series)))

    @cached_property
    def member_anomalies(self) -> DataFrame:
        return self.shared("member_anomalies", FORECAST, lambda: R.member_anomalies(self.regional_series))


class SomeMonths(Forecasts):
    """The job over some months' forecasts, and the hindcasts of their calendar months."""

    def __init__(self, whole: Forecasts, months: DataFrame):
        super().__init__(whole.spark, whole.inputs.root, whole.factor)
        self.whole, self.months = whole, months

    def shared(self, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """Tables of areas and people are those of the whole job; what depends on fields is built for these months."""
        return keep(build()) if "ensemble_fields" in tables else self.whole.shared(name, tables, build)

    def monthly(self, name: str, build: Callable[[Forecasts], DataFrame]) -> DataFrame:
        return build(self)

    @cached_property
    def accepted(self) -> DataFrame:
        return I.accepted_fields(self._own(self.inputs.ensemble_fields), self._own(I.truncated_keys(self.whole.messages)))

    def _own(self, rows: DataFrame) -> DataFrame:
        grids = self.domains.select(F.col("grid_id").alias("grid"), "country")
        months = self.months.withColumnRenamed("init_date", "month").join(grids, "country")
        same_month = (F.month("init_date") == F.month("month")) & ((F.col("stream") == "hindcast") | (F.col("init_date") == F.col("month")))
        # A row per grid and month: few enough to send to the fields, which then stay where they are.
        return rows.join(F.broadcast(months), (F.col("grid_id") == F.col("grid")) & same_month, "left_semi")
