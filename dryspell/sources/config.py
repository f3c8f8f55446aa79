"""Settings, season calendar, district sheet and run log as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Model names of the configuration and the accumulation window they select.
MODEL_WINDOWS = {"seasonal_rainfall_forecast": 1, "seasonal_rainfall_forecast_3m": 3}
# Alert modes of the configuration and what decides the alert class.
ALERT_MODES = {"probability": "probability", "disable": "trigger"}
# Portal switch words that mean "on" (compared case-insensitively).
PORTAL_ON_WORDS = ["enable", "enabled"]
# English month abbreviations in calendar order.
MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _case(col: F.Column, mapping: dict) -> F.Column:
    out = None
    for k, v in mapping.items():
        out = F.when(col == k, F.lit(v)) if out is None else out.when(col == k, F.lit(v))
    return out


def country_settings(config: DataFrame) -> DataFrame:
    """Per country: sorted admin levels, window length, thresholds, alert rule, portal flag."""
    return config.select(
        "country",
        F.array_sort(F.array_distinct("admin_levels")).alias("admin_levels"),
        _case(F.col("model"), MODEL_WINDOWS).cast("int").alias("window_months"),
        "p_min",
        "area_min",
        "tercile_q",
        _case(F.col("alert_mode"), ALERT_MODES).alias("alert_by"),
        F.expr(
            "transform(array_sort(transform(alert_levels, (l, i) -> struct(l.threshold as t, i as i, l as l))),"
            " s -> s.l)"
        ).alias("levels"),
        F.lower(F.col("portal_switch")).isin(PORTAL_ON_WORDS).alias("portal_on"),
        F.col("alert_levels").alias("config_levels"),
    )


def calendar_entries(calendar: DataFrame) -> DataFrame:
    """Typed calendar: month number, lead in months, entry position."""
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return calendar.select(
        "country",
        "climate_region_code",
        F.trim("climate_region_name").alias("climate_region_name"),
        F.array_position(months, F.lower(F.trim("month_name"))).cast("int").alias("month"),
        F.col("entry_pos").alias("position"),
        "season",
        F.regexp_extract("lead_label", r"^\s*(\d+)\s*-month", 1).cast("int").alias("lead_time"),
    )


def effective_runs(requests: DataFrame) -> DataFrame:
    """One run per country and month: the latest request (then greatest id) wins.

    A grouped aggregate with partial maxima; a country with many reruns still
    sends one row per task and month to the shuffle.
    """
    reqs = requests.withColumn("run_month", F.to_date(F.concat(F.trim("run_month"), F.lit("-01"))))
    best = reqs.groupBy("country", "run_month").agg(
        F.max(F.struct("requested_ts", "request_id", "stages", "scenario")).alias("r"),
        F.count_distinct("request_id").alias("n_requests"),
    )
    return best.select(
        "country",
        "run_month",
        F.col("r.request_id").alias("request_id"),
        F.col("r.requested_ts").alias("requested_ts"),
        F.col("r.stages").alias("stages"),
        F.col("r.scenario").alias("scenario"),
        "n_requests",
    )


def has_stage(stages: F.Column, stage: str) -> F.Column:
    """True when the comma-separated stage list names ``stage``."""
    return F.array_contains(F.transform(F.split(stages, ","), lambda s: F.trim(s)), stage)


def climate_regions(mapping: DataFrame) -> DataFrame:
    """Member pcodes of each climate region at levels 1 and 2 from the district sheet.

    The region name is the most frequent trimmed spelling, compared without
    case; ties go to the smaller value.
    """
    m = mapping.select(
        "country",
        "climate_region_code",
        F.trim("adm1_pcode").alias("p1"),
        F.trim("adm2_pcode").alias("p2"),
        F.trim("climate_region").alias("name"),
    )
    spell = m.groupBy("country", "climate_region_code", F.lower("name").alias("lname"), "name").agg(
        F.count(F.lit(1)).alias("n")
    )
    # most frequent spelling; on ties the smaller spelling
    per_lower = spell.groupBy("country", "climate_region_code", "lname").agg(
        F.sum("n").alias("nl"),
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("shown"),
    )
    names = per_lower.groupBy("country", "climate_region_code").agg(
        F.min_by("shown", F.struct(-F.col("nl"), F.col("lname"))).alias("climate_region_name")
    )
    levels = m.select(
        "country",
        "climate_region_code",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("adm_level"), F.col("p1").alias("pcode")),
                F.struct(F.lit(2).alias("adm_level"), F.col("p2").alias("pcode")),
            )
        ).alias("e"),
    ).select("country", "climate_region_code", "e.adm_level", "e.pcode")
    grouped = levels.groupBy("country", "climate_region_code", "adm_level").agg(
        F.array_sort(F.collect_set("pcode")).alias("pcodes")
    )
    return grouped.join(names, ["country", "climate_region_code"]).select(
        "country",
        "climate_region_code",
        "adm_level",
        "climate_region_name",
        "pcodes",
        F.concat_ws("_", "country", F.col("climate_region_code").cast("string")).alias("record_id"),
    )


def region_members(regions: DataFrame) -> DataFrame:
    """Bridge table: one row per region, level and member pcode."""
    return regions.select(
        "country", "climate_region_code", "adm_level", F.explode("pcodes").alias("pcode")
    )
