"""Ingest choices, shared tables and stores, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dryspell import session
from dryspell.operators import history as H
from dryspell.plans.context import Forecasts
from dryspell.schemas import INPUTS
from dryspell.sources import ensemble as I
from dryspell.sources import sinks

D = dt.date(2024, 3, 1)


def _messages(spark, rows):
    """Made-up messages of one grid: (field_id, x_off, member, width, vals, hour of arrival)."""
    return spark.createDataFrame(
        [(i, "E-C", "forecast", D, member, 1, x, 0, width, vals, dt.datetime(2024, 3, 5, hour)) for i, x, member, width, vals, hour in rows],
        INPUTS["ensemble_fields"],
    )


def test_latest_complete_message_wins(spark):
    fields = _messages(spark, [
        (1, 0, 0, 2, [1.0, 2.0], 1),
        (1, 0, 0, 2, [1.0, 2.0], 1),  # repeated
        (2, 0, 0, 2, [3.0, 4.0], 2),  # corrected
        (3, 0, 0, 2, [9.0], 3),  # truncated, though the latest
        (4, 0, 1, 2, [7.0], 1),  # no complete message of this member
        (5, 0, 2, 2, None, 1),
    ])
    assert [(r.field_id, r.vals) for r in I.accepted_fields(fields).collect()] == [(2, [3.0, 4.0])]
    rejected = {(r.field_id, r.reason, r["count"]) for r in I.rejected_fields(fields.where("vals is not null")).collect()}
    assert rejected == {(1, "repeat", 1), (1, "superseded", 1), (3, "truncated", 1), (4, "truncated", 1)}


def test_values_are_shuffled_once_by_series(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = I.accepted_fields(_messages(spark, [(1, 0, 0, 1, [1.0], 1)]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("REPARTITION_BY_COL") == 1


def test_mosaic_takes_the_first_value_of_a_cell(spark):
    nan = float("nan")
    grid = spark.createDataFrame([("E-C", "C", "ensemble", 0.0, 0.0, 1.0, 1.0, 3, 2, None)], INPUTS["domains"])
    fields = _messages(spark, [
        (1, 0, 0, 2, [1.0, nan, nan, 4.0], 1),
        (2, 1, 0, 2, [20.0, 30.0, 50.0, nan], 2),
        (3, 0, 1, 2, [nan] * 4, 1),
    ])
    got = {r.member: (r.vals, r.n_tiles) for r in I.mosaic(fields, grid).collect()}
    assert got == {0: ([1.0, 20.0, 30.0, None, 4.0, None], 2), 1: ([None] * 6, 0)}


def test_mosaic_keeps_values_in_arrays(spark):
    grid = spark.createDataFrame([("E-C", "C", "ensemble", 0.0, 0.0, 1.0, 1.0, 3, 2, None)], INPUTS["domains"])
    plan = I.mosaic(_messages(spark, [(1, 0, 0, 1, [1.0], 1)]), grid)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_shared_table_follows_its_inputs(spark, tmp_path):
    session.configure(spark)
    path, built = str(tmp_path / "domains.parquet"), []

    def rows():
        def build():
            built.append(1)
            return spark.read.parquet(path)

        return Forecasts(spark, str(tmp_path)).shared("copy", ("domains",), build).count()

    spark.range(3).write.parquet(path)
    assert (rows(), rows(), len(built)) == (3, 3, 1)
    spark.range(2).write.mode("append").parquet(path)
    assert (rows(), len(built)) == (5, 2)


def test_rerun_replaces_its_own_months(spark, tmp_path):
    session.configure(spark)
    path = str(tmp_path / "store")
    months = spark.range(4).select((F.col("id") % 2).alias("month"), F.lit("first").alias("run"), "id")
    sinks.write_partitions(months, path, ["month"])
    sinks.write_partitions(months.where("month = 1 and id = 1").withColumn("run", F.lit("second")), path, ["month"])
    assert sorted(map(tuple, spark.read.parquet(path).select("month", "run", "id").collect())) == [(0, "first", 0), (0, "first", 2), (1, "second", 1)]


def test_units_are_merged_into_their_own_months(spark, tmp_path):
    session.configure(spark)
    path, schema = str(tmp_path / "units"), "month int, unit string, at int, state string"

    def merge(*rows):
        H.merge_stored(spark.createDataFrame(rows, schema), path, ["month"], ["month", "unit"], ["at"])
        return sorted(map(tuple, sinks.read_partitions(spark, path, ["month"], schema).select("month", "unit", "at", "state").collect()))

    def files(month):
        return sorted(p.name for p in (tmp_path / "units" / f"month={month}").glob("*.parquet"))

    first = merge((1, "a", 1, "old"), (1, "a", 2, "new"), (1, "b", 1, "only here"), (2, "a", 1, "other month"))
    assert first == [(1, "a", 2, "new"), (1, "b", 1, "only here"), (2, "a", 1, "other month")]
    untouched = files(2)
    late = merge((1, "a", 3, "newest"), (1, "b", 0, "late and older"), (1, "c", 3, "added"))
    assert late == [(1, "a", 3, "newest"), (1, "b", 1, "only here"), (1, "c", 3, "added"), (2, "a", 1, "other month")]
    assert files(2) == untouched
    assert merge((1, "a", 3, "newest")) == late


def test_partitions_are_written_to_few_files_without_adaptive_execution(spark, tmp_path):
    session.configure(spark)
    rows = spark.range(0, 400, 1, 4).select((F.col("id") % 5).alias("month"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sinks.write_partitions(rows, str(tmp_path / "store"), ["month"])
    finally:
        session.configure(spark)
    assert len(list((tmp_path / "store").glob("*/*.parquet"))) == 5
