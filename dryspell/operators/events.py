"""Season calendar events: what each run is expected to report, and which go out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGION = ["country", "climate_region_code"]
RUN_EVENT = ["country", "climate_region_code", "run_month", "lead_time"]
# Exposure indicators sent per place, in message order.
INDICATORS = ["population_affected", "forecast_severity", "forecast_trigger"]
# Disaster type of every exposure message.
DISASTER_TYPE = "drought"


def event_name(name: F.Column, season: F.Column) -> F.Column:
    """'{season}_National' when the name before its first '_' is 'national' (any case),
    else '{name} {season}_{name}'."""
    national = F.lower(F.split_part(name, F.lit("_"), F.lit(1))) == "national"
    return F.when(national, F.concat(season, F.lit("_National"))).otherwise(
        F.concat(name, F.lit(" "), season, F.lit("_"), name)
    )


def event_names(calendar: DataFrame) -> DataFrame:
    d = calendar.select(*REGION, "climate_region_name", "season").distinct()
    return d.withColumn("event_name", event_name(F.col("climate_region_name"), F.col("season")))


def event_status(region_rows: DataFrame) -> DataFrame:
    """'trigger' when triggered, else 'alert' when the class is not 'no'; other rows drop."""
    status = F.when(F.col("triggered") == 1, "trigger").when(F.col("alert_class") != "no", "alert")
    return region_rows.select(*RUN_EVENT, status.alias("status")).where(F.col("status").isNotNull())


def expected_events(calendar: DataFrame, runs: DataFrame, max_lead: int = 3) -> DataFrame:
    """Seasons the calendar expects per run, region and lead 0..max_lead.

    On a shared lead the entry with the greatest position wins; ``last_entry_lead``
    is the lead of the month's last entry of the region.
    """
    r = runs.select("country", "run_month", F.month("run_month").alias("month"))
    j = r.join(calendar, ["country", "month"])
    last = j.groupBy(*REGION, "run_month").agg(F.max_by("lead_time", "position").alias("last_entry_lead"))
    ev = (
        j.where(F.col("lead_time").between(0, max_lead))
        .groupBy(*RUN_EVENT)
        .agg(F.max_by("season", "position").alias("season"))
    )
    return ev.join(last, [*REGION, "run_month"])


def preseason_months(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Greatest month in which the event's season was one month ahead, dated before the run."""
    pre = (
        calendar.where(F.col("lead_time") == 1)
        .groupBy(*REGION, "season")
        .agg(F.max("month").alias("pm"))
    )
    j = events.join(pre, [*REGION, "season"])
    year = F.year("run_month") - F.when(F.col("pm") > F.month("run_month"), 1).otherwise(0)
    return j.select(*RUN_EVENT, F.make_date(year, F.col("pm"), F.lit(1)).alias("preseason"))


def preseason_fallback(events: DataFrame, preseason: DataFrame, stored_regions: DataFrame) -> DataFrame:
    """For lead-0 events with a stored pre-season snapshot: whether its region had
    triggered at lead 0 there. NULL otherwise (current data decide)."""
    months = stored_regions.select("country", F.col("run_month").alias("preseason")).distinct()
    trig = (
        stored_regions.where((F.col("lead_time") == 0) & (F.col("triggered") == 1))
        .select(*REGION, F.col("run_month").alias("preseason"), F.lit(True).alias("hit"))
        .distinct()
    )
    e = events.join(preseason, RUN_EVENT, "left")
    e = e.join(months.withColumn("stored", F.lit(True)), ["country", "preseason"], "left")
    e = e.join(trig, [*REGION, "preseason"], "left")
    use = (F.col("lead_time") == 0) & F.col("preseason").isNotNull() & F.coalesce("stored", F.lit(False))
    return e.select(
        *RUN_EVENT, "season", "last_entry_lead",
        F.when(use, F.coalesce("hit", F.lit(False))).alias("preseason_triggered"),
    )


def active_events(fallback: DataFrame, status: DataFrame, names: DataFrame) -> DataFrame:
    """Keep when the pre-season run triggered, or (no look-back) the run shows a status."""
    j = fallback.join(status, RUN_EVENT, "left")
    keep = F.coalesce(F.col("preseason_triggered"), F.col("status").isNotNull())
    n = names.groupBy(*REGION, "season").agg(F.max("event_name").alias("event_name"))
    return j.where(keep).join(n, [*REGION, "season"], "left").select(
        *RUN_EVENT, "season", "event_name", "last_entry_lead"
    )


def portal_trigger(admin: DataFrame, settings: DataFrame) -> DataFrame:
    s = settings.select("country", "portal_on")
    return admin.join(s, "country").withColumn(
        "forecast_trigger", F.when((F.col("triggered") > 0) & F.col("portal_on"), 1).otherwise(0)
    )


def amounts(admin: DataFrame) -> DataFrame:
    """One row per admin forecast and indicator, with the amount that messages carry."""
    values = dict(zip(INDICATORS, ("pop_affected", "triggered", "forecast_trigger"), strict=True))
    each = F.array(*(F.struct(F.lit(i).alias("indicator"), F.col(c).cast("double").alias("amount")) for i, c in values.items()))
    return admin.select("country", "adm_level", "pcode", "init_date", "lead_time", F.inline(each))


def exposure_rows(active: DataFrame, members: DataFrame, admin: DataFrame, levels: DataFrame) -> DataFrame:
    """One amount per active event, configured level, member pcode and indicator.

    Amounts are read at the region's last calendar entry lead of the month.
    ``admin`` needs ``run_month`` (its init), ``forecast_trigger``.
    """
    m = members.join(levels, ["country", "adm_level"])
    ev = active.join(m, REGION)
    a = amounts(admin).withColumnsRenamed({"init_date": "run_month", "lead_time": "last_entry_lead"})
    j = ev.join(a, ["country", "adm_level", "pcode", "run_month", "last_entry_lead"])
    return j.select("country", "run_month", "event_name", "lead_time", "adm_level", "pcode", "indicator", "amount")


def in_season_exposure(active: DataFrame, preseason: DataFrame, members: DataFrame, admin: DataFrame, levels: DataFrame) -> DataFrame:
    """Amounts of events under way, from the admin forecasts of the month before their season (``source_month``)."""
    places = members.join(levels, ["country", "adm_level"])
    events = active.join(preseason, RUN_EVENT).drop("lead_time").join(places, REGION)
    stored = amounts(admin).withColumnsRenamed({"init_date": "preseason", "lead_time": "last_entry_lead"})
    return events.join(stored, ["country", "adm_level", "pcode", "preseason", "last_entry_lead"]).select(
        "country", "run_month", "climate_region_code", "event_name", F.col("preseason").alias("source_month"),
        "adm_level", "pcode", "indicator", "amount",
    )


def season_warnings(expected: DataFrame, status: DataFrame) -> DataFrame:
    """Per coming season of a region: the runs that expected it, and those that warned or triggered.

    A season counts as coming one to three months ahead. Leads are the greatest at
    which a run warned; ``last_status`` is that of the last run before the season.
    """
    coming = expected.where(F.col("lead_time").between(1, 3)).join(status, RUN_EVENT, "left")
    lead, triggered = F.col("lead_time"), F.col("status") == "trigger"
    return coming.groupBy(*REGION, "season", F.add_months("run_month", lead).alias("season_start")).agg(
        F.count("*").alias("n_runs"),
        F.count("status").alias("n_warned"),
        F.count_if(triggered).alias("n_triggered"),
        F.max(F.when(F.col("status").isNotNull(), lead)).alias("first_warned_lead"),
        F.max(F.when(triggered, lead)).alias("first_triggered_lead"),
        F.min_by(F.coalesce("status", F.lit("no")), lead).alias("last_status"),
    )


def empty_exposure(send_runs: DataFrame, active: DataFrame, members: DataFrame, levels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Zero amounts for send runs without any active event, over every member pcode,
    indicator and calendar lead of the run month (all regions, any lead)."""
    quiet = send_runs.select("country", "run_month").join(
        active.select("country", "run_month").distinct(), ["country", "run_month"], "left_anti"
    )
    leads = (
        quiet.withColumn("month", F.month("run_month"))
        .join(calendar.select("country", "month", "lead_time"), ["country", "month"])
        .select("country", "run_month", "lead_time")
        .distinct()
    )
    places = members.join(levels, ["country", "adm_level"]).select("country", "adm_level", "pcode").distinct()
    ind = F.explode(F.array(*[F.lit(i) for i in INDICATORS])).alias("indicator")
    return leads.join(places, "country").select(
        "country", "run_month", "lead_time", "adm_level", "pcode", ind,
        F.lit(0.0).alias("amount"), F.lit(None).cast("string").alias("event_name"),
    )


def exposure_payloads(rows: DataFrame, run_ts: DataFrame) -> DataFrame:
    """One message per run, event (or zero set), lead, indicator and level; places sorted."""
    k = ["country", "run_month", "event_name", "lead_time", "indicator", "adm_level"]
    per_place = rows.groupBy(*k, "pcode").agg(F.max("amount").alias("amount"))
    g = per_place.groupBy(*k).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("pcode").alias("placeCode"), F.col("amount").alias("amount")))
        ).alias("exposurePlaceCodes")
    )
    g = g.join(run_ts.select("country", "run_month", "run_ts"), ["country", "run_month"], "left")
    return g.select(
        F.col("country").alias("countryCodeISO3"),
        "run_month",
        F.concat(F.col("lead_time").cast("string"), F.lit("-month")).alias("leadTime"),
        F.col("indicator").alias("dynamicIndicator"),
        F.col("adm_level").alias("adminLevel"),
        "exposurePlaceCodes",
        F.lit(DISASTER_TYPE).alias("disasterType"),
        F.col("event_name").alias("eventName"),
        F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )


MESSAGE_FIELDS = [
    "countryCodeISO3", "leadTime", "dynamicIndicator", "adminLevel", "exposurePlaceCodes",
    "disasterType", "eventName", "date",
]


def outbox_rows(payloads: DataFrame, send_runs: DataFrame, run_ts: DataFrame) -> DataFrame:
    """Messages as JSON bodies (NULL fields kept as null) plus one closing notice per send run."""
    opts = {"ignoreNullFields": "false"}
    msgs = payloads.select(
        F.col("countryCodeISO3").alias("country"), "run_month", F.lit("exposure").alias("endpoint"),
        F.to_json(F.struct(*MESSAGE_FIELDS), opts).alias("body"),
    )
    n = send_runs.select("country", "run_month").join(run_ts.select("country", "run_month", "run_ts"), ["country", "run_month"], "left")
    notices = n.select(
        "country", "run_month", F.lit("notice").alias("endpoint"),
        F.to_json(
            F.struct(
                F.col("country").alias("countryCodeISO3"),
                F.lit(DISASTER_TYPE).alias("disasterType"),
                F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
            ),
            opts,
        ).alias("body"),
    )
    return msgs.unionByName(notices)
