"""Snapshot history: record ids, last-write-wins merges, typed reads and latest snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.time import iso_seconds
from dryspell.sources import sinks


def record_id(code: F.Column, run_ts: F.Column, lead_time: F.Column) -> F.Column:
    """'{code}_{yyyy-MM-ddTHH:mm:ss}_{lead}'."""
    return F.concat_ws("_", code, iso_seconds(run_ts), lead_time.cast("string"))


def upsert(old: DataFrame, new: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge by key, the greatest ``order`` (write order) winning; keys only in ``old`` stay.

    One grouped aggregate over the union: partial per task, so a month with many
    rewrites still shuffles one row per key and task.
    """
    both = old.unionByName(new, allowMissingColumns=True)
    cols = [c for c in both.columns if c not in keys]
    best = both.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_stored(changed: DataFrame, path: str, partition_by: list[str], keys: list[str], order: list[str]) -> None:
    """Merge `changed` into the keyed table at `path`, as ``upsert`` does; `keys` include the partition columns.

    Only partitions that `changed` has rows of are read and replaced, and merging the
    same rows again changes nothing.
    """
    spark, changed = changed.sparkSession, sinks.keep(changed)
    old = changed.limit(0)
    if sinks.exists(spark, path):
        # A row per partition: few enough to send to the stored files, of which the others are not opened.
        parts = F.broadcast(changed.select(*partition_by).distinct())
        old = sinks.read_partitions(spark, path, partition_by, changed.schema).join(parts, partition_by, "left_semi")
    # Written apart first: a partition can't be replaced while it is read.
    sinks.write_partitions(sinks.keep(upsert(old, changed, keys, order)), path, partition_by)


def filter_history(
    records: DataFrame,
    country: str | None = None,
    start: date | None = None,
    end: date | None = None,
    adm_level: int | None = None,
    climate_region_code: int | None = None,
    pcode: str | None = None,
    lead_time: int | None = None,
) -> DataFrame:
    """Typed, ANDed optional predicates; ``run_ts`` in the half-open [start, end).

    Country and dates are partition columns of the store, so they prune files.
    """
    cond = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country") == country)
    if start is not None:
        cond = cond & (F.col("run_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("run_ts") < F.lit(end).cast("timestamp"))
    if adm_level is not None:
        cond = cond & (F.col("adm_level") == adm_level)
    if climate_region_code is not None:
        cond = cond & (F.col("climate_region_code") == climate_region_code)
    if pcode is not None:
        cond = cond & (F.col("pcode") == pcode)
    if lead_time is not None:
        cond = cond & (F.col("lead_time") == lead_time)
    return records.where(cond)


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Areas whose trigger or alert class differs between a country's consecutive snapshots.

    Forecasts are compared for the same target month (``valid_month``); one that
    only a single snapshot covers gives no row. Two NULLs are equal.
    """
    earlier = Window.partitionBy("country").orderBy("run_month")
    # One row per country and month.
    months = records.select("country", "run_month").distinct().withColumn("previous_month", F.lag("run_month").over(earlier))
    target = ["country", "adm_level", "pcode", "valid_month"]
    rows = records.withColumn("valid_month", F.add_months("run_month", F.col("lead_time")))
    before = rows.select(
        *target, F.col("run_month").alias("previous_month"), F.col("triggered").alias("triggered_before"),
        F.col("alert_class").alias("alert_class_before"),
    )
    both = rows.join(months, ["country", "run_month"]).join(before, [*target, "previous_month"])
    same = F.col("triggered").eqNullSafe(F.col("triggered_before")) & F.col("alert_class").eqNullSafe(F.col("alert_class_before"))
    return both.where(~same).select(
        "country", "run_month", "previous_month", "adm_level", "pcode", "valid_month", "lead_time",
        "triggered_before", "triggered", "alert_class_before", "alert_class",
    )


def latest_snapshot(records: DataFrame) -> DataFrame:
    """All records sharing the greatest ``run_ts`` of their country.

    The per-country maximum is a small aggregate joined back, so no country's
    records are gathered into one window partition.
    """
    last = records.groupBy("country").agg(F.max("run_ts").alias("run_ts"))
    return records.join(last, ["country", "run_ts"], "left_semi")
