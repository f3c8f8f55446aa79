"""Run-level products: effective runs, stored snapshots, events and exposure messages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell import session
from dryspell.functions.time import move_to_month
from dryspell.operators import events as EV
from dryspell.operators import history as H
from dryspell.plans import forecasts as FP
from dryspell.plans.context import BASELINE, Forecasts, keep
from dryspell.schemas import SNAPSHOTS
from dryspell.sources import config as C
from dryspell.sources import sinks

MONTH = ["country", "run_month"]


class Runs:
    """Per-run tables on top of a ``Forecasts`` job.

    Forecasts use the configured thresholds, or with `scenario_runs` those of
    each run's scenario; the two kinds have a snapshot store each. `runs`
    narrows the job to some of the effective runs.
    """

    def __init__(self, f: Forecasts, scenario_runs: bool = False, runs: DataFrame | None = None):
        self.f = f
        self.scenario_runs = scenario_runs
        self.chosen = f.runs if runs is None else runs

    @cached_property
    def runs(self) -> DataFrame:
        return self.chosen.withColumn("run_ts", move_to_month(F.col("requested_ts"), F.col("run_month")))

    @cached_property
    def send_runs(self) -> DataFrame:
        return self.runs.where(C.has_stage(F.col("stages"), "send"))

    @cached_property
    def forecast_runs(self) -> DataFrame:
        return self.runs.where(C.has_stage(F.col("stages"), "forecast"))

    @cached_property
    def thresholds(self) -> DataFrame | None:
        """Thresholds of each run's scenario; None stands for the configured ones."""
        f = self.f
        if not self.scenario_runs:
            return None
        sc = f.inputs.scenario_thresholds
        o = self.runs.select("country", F.col("run_month").alias("init_date"), "scenario").join(
            sc, "scenario", "left"
        )
        o = o.select(
            "country", "init_date", F.coalesce("scenario", F.lit(BASELINE)).alias("scenario"),
            "p_min_grid", "p_min_admin",
        )
        return f.thresholds(o)

    def _stamped(self, forecasts: DataFrame) -> DataFrame:
        r = self.runs.select("country", F.col("run_month").alias("init_date"), "run_month", "run_ts", "request_id", "stages")
        return forecasts.join(r, ["country", "init_date"])

    @cached_property
    def region_rows(self) -> DataFrame:
        """Region forecasts of effective runs (init = run month), with run stamps."""
        rows = self._stamped(FP.region_forecast(self.f, self.thresholds))
        return keep(rows) if self.scenario_runs else rows

    @cached_property
    def admin_all(self) -> DataFrame:
        rows = FP.admin_forecast(self.f, self.thresholds)
        return keep(rows) if self.scenario_runs else rows

    @cached_property
    def admin_rows(self) -> DataFrame:
        return self._stamped(self.admin_all)

    # snapshots -----------------------------------------------------------
    @cached_property
    def store(self) -> str:
        area = "monthly/snapshots" if self.scenario_runs else "snapshots"
        return f"{session.store_root(self.f.spark, self.f.inputs.root)}/{area}"

    def save_snapshots(self, runs: DataFrame, kinds: tuple[str, ...] = ("region", "admin")) -> None:
        """Write the region and admin records of `runs`; other months stay as they are.

        A run without forecasts of its own leaves its month empty.
        """
        for kind in kinds:
            rows = self.region_rows if kind == "region" else self.admin_rows
            rows = rows.withColumn("code", F.col("climate_region_code" if kind == "region" else "pcode").cast("string"))
            rows = rows.where(C.has_stage(F.col("stages"), "forecast")).join(runs.select(*MONTH), MONTH, "left_semi").withColumns(
                {"kind": F.lit(kind), "record_id": H.record_id(F.col("code"), F.col("run_ts"), F.col("lead_time"))}
            )
            columns = [field.split()[0] for field in SNAPSHOTS[kind].split(", ")]
            sinks.write_partitions(rows.select(*columns), f"{self.store}/{kind}", MONTH, runs)

    def stored(self, kind: str) -> DataFrame:
        return sinks.read_partitions(self.f.spark, f"{self.store}/{kind}", MONTH, SNAPSHOTS[kind])

    @cached_property
    def snapshots(self) -> dict[str, DataFrame]:
        """Region and admin records of the store, after saving the runs that it lacks and clearing withdrawn ones."""
        inits = self.f.forecast_inits.select("country", F.col("init_date").alias("run_month"))
        wanted = self.forecast_runs.select(*MONTH, "request_id").join(inits, MONTH, "left_semi")
        # Admin records are written last: a run that has them is complete.
        if sinks.exists(self.f.spark, f"{self.store}/admin"):
            held = self.stored("admin").select(*MONTH, "request_id").distinct()
            old = held.join(wanted, [*MONTH, "request_id"], "left_anti").join(self.runs, MONTH, "left_semi")
            outdated = keep(wanted.join(held, [*MONTH, "request_id"], "left_anti").unionByName(old).select(*MONTH).distinct())
        else:
            outdated = keep(self.runs.select(*MONTH))
        if not outdated.isEmpty():
            self.save_snapshots(outdated)
        return {kind: self.stored(kind) for kind in SNAPSHOTS}

    # events --------------------------------------------------------------
    @cached_property
    def expected(self) -> DataFrame:
        return EV.expected_events(self.f.calendar, self.runs)

    @cached_property
    def preseason(self) -> DataFrame:
        return EV.preseason_months(self.expected, self.f.calendar)

    @cached_property
    def fallback(self) -> DataFrame:
        return EV.preseason_fallback(self.expected, self.preseason, self.snapshots["region"])

    @cached_property
    def status(self) -> DataFrame:
        return EV.event_status(self.region_rows)

    @cached_property
    def names(self) -> DataFrame:
        return EV.event_names(self.f.calendar)

    @cached_property
    def active(self) -> DataFrame:
        return keep(EV.active_events(self.fallback, self.status, self.names))

    @cached_property
    def members(self) -> DataFrame:
        return C.region_members(self.f.regions)

    @cached_property
    def levels(self) -> DataFrame:
        return self.f.settings.select("country", F.explode("admin_levels").alias("adm_level"))

    @cached_property
    def admin_portal(self) -> DataFrame:
        return EV.portal_trigger(self.admin_all, self.f.settings)

    @cached_property
    def exposure_rows(self) -> DataFrame:
        return EV.exposure_rows(self.active, self.members, self.admin_portal, self.levels)

    @cached_property
    def empty_exposure(self) -> DataFrame:
        return EV.empty_exposure(self.send_runs, self.active, self.members, self.levels, self.f.calendar)

    @cached_property
    def payloads(self) -> DataFrame:
        return EV.exposure_payloads(self.exposure_rows.unionByName(self.empty_exposure), self.runs)

    @cached_property
    def report(self) -> DataFrame:
        s = self.send_runs.select(F.col("country").alias("countryCodeISO3"), "run_month")
        return self.payloads.join(s, ["countryCodeISO3", "run_month"], "left_semi")
