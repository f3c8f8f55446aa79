"""Forecasts kept current as fields arrive, on a small part of the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dryspell.operators import deliveries as D
from dryspell.plans import forecasts as FP
from dryspell.plans import jobs
from dryspell.plans.context import Forecasts
from dryspell.schemas import INPUTS
from dryspell.session import configure
from dryspell.sources import ensemble as I
from dryspell.sources import sinks
from dryspell.streaming import fields as SF

MAY = dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def fields(spark, data_dir):
    """The fields of one country, of a few members and hindcast years."""
    configure(spark)
    every = spark.read.schema(INPUTS["ensemble_fields"]).parquet(f"{data_dir}/sf0.001/ensemble_fields.parquet")
    some = every.where("grid_id = 'E-Q00' and member < 4 and (stream = 'forecast' or year(init_date) < 1994)")
    months = sorted(row[0] for row in some.where("stream = 'forecast'").select("init_date").distinct().collect())[:3]
    return sinks.keep(some.where(F.month("init_date").isin([m.month for m in months]) & ((F.col("stream") == "hindcast") | F.col("init_date").isin(months))))


def folder(tmp_path, name, data_dir, fields):
    """An input folder with these fields and the other test tables."""
    root = tmp_path / name
    root.mkdir()
    for table in INPUTS:
        if table != "ensemble_fields":
            os.symlink(f"{data_dir}/sf0.001/{table}.parquet", root / f"{table}.parquet")
    fields.write.parquet(str(root / "ensemble_fields.parquet"))
    return str(root)


def rows(df):
    return sorted(repr([(c, row[c]) for c in sorted(df.columns)]) for row in df.collect())


def test_late_field_rebuilds_its_month_only(spark, tmp_path, data_dir, fields):
    root = folder(tmp_path, "in", data_dir, fields)
    FP.admin_forecast(Forecasts(spark, root))
    month = fields.where("stream = 'forecast'").agg(F.min("init_date")).first()[0]
    # A made-up correction of one member's fields: no rain at all.
    dry = fields.where((F.col("stream") == "forecast") & (F.col("init_date") == F.lit(month)) & (F.col("member") == 1))
    dry = dry.withColumns({"vals": F.transform("vals", lambda v: v * 0), "field_id": F.col("field_id") + 10**12, "received_ts": F.col("received_ts") + F.expr("interval 90 days")})
    sinks.keep(dry).write.mode("append").parquet(f"{root}/ensemble_fields.parquet")

    late = Forecasts(spark, root)
    updated = FP.admin_forecast(late)
    assert list(late._parts) == [(("Q00", month),)]
    whole = FP._admin_forecast(Forecasts(spark, folder(tmp_path, "all", data_dir, spark.read.parquet(f"{root}/ensemble_fields.parquet"))), None, True)
    assert rows(updated) == rows(whole.select(updated.columns))
    assert rows(jobs.probability_layers(spark, root)) == rows(jobs.probability_layers(spark, str(tmp_path / "all")))


def test_acceptance_over_time(spark):
    def message(field_id, member, n_vals, month, stream="forecast", init=MAY):
        return ("E-C", 0, 0, stream, init, member, 1, field_id, dt.datetime(2024, month, 9), n_vals)

    schema = "grid_id string, x_off int, y_off int, stream string, init_date date, member int, forecast_month int, field_id long, received_ts timestamp, n_vals int"
    messages = spark.createDataFrame([
        message(1, 0, 3, 5), message(2, 0, 3, 7),  # corrected later
        message(3, 1, 2, 5),  # looks complete until longer ones arrive
        message(4, 2, 4, 6), message(5, 0, 4, 8), message(6, 0, 1, 9),
        message(7, 0, 4, 8, "hindcast", dt.date(1999, 5, 1)),
    ], schema)
    # In May, three values are the most, so member 1 is truncated from the start; in June, four are.
    history = D.acceptance_history(messages)
    forecast = sorted((r.member, r.delivery.month, r.field_id, r.until and r.until.month) for r in history.where("stream = 'forecast'").collect())
    assert forecast == [(0, 5, 1, 6), (0, 6, None, 8), (0, 8, 5, None), (2, 6, 4, None)]
    touched = sorted((r.delivery.month, r.n_fields) for r in D.rebuilt_forecasts(history).collect())
    assert touched == [(5, 1), (6, 2), (8, 2)]
    assert [(r.member, r.field_id) for r in D.accepted_ids(messages).where("stream = 'forecast'").orderBy("member").collect()] == [(0, 5), (2, 4)]


def test_months_that_a_rerun_leaves_empty_are_cleared(spark, tmp_path):
    path, key = str(tmp_path / "store"), ["country", "month"]
    old = spark.createDataFrame([("A", 1, "x"), ("A", 2, "x"), ("B", 1, "x")], "country string, month int, body string")
    sinks.write_partitions(old, path, key)
    runs = spark.createDataFrame([("A", 1), ("A", 2)], "country string, month int")
    sinks.write_partitions(old.where("country = 'A' and month = 2").withColumn("body", F.lit("y")), path, key, runs)
    assert sorted((r.country, r.month, r.body) for r in sinks.read_partitions(spark, path, key).collect()) == [("A", 2, "y"), ("B", 1, "x")]


def test_stream_merges_what_a_batch_changes(spark, tmp_path):
    configure(spark)
    arrivals, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))

    def arrive(*messages):
        """Made-up messages: (field_id, grid, member, number of values, day of arrival). Those of grid E-B are for June."""
        rows = [(i, grid, "forecast", MAY.replace(month=6) if grid == "E-B" else MAY, member, 1, 0, 0, 2, [1.0] * n, dt.datetime(2024, 5, day)) for i, grid, member, n, day in messages]
        spark.createDataFrame(rows, INPUTS["ensemble_fields"]).coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(INPUTS["ensemble_fields"]).parquet(arrivals)
        SF.start(stream, table, checkpoint).awaitTermination()
        return sorted((r.grid_id, r.member, r.field_id, r.n_messages) for r in SF.accepted(spark, table).collect())

    first = arrive((1, "E-A", 0, 4, 6), (1, "E-A", 0, 4, 6), (2, "E-A", 1, 2, 6), (3, "E-B", 0, 4, 6))
    assert first == [("E-A", 0, 1, 1), ("E-B", 0, 3, 1)]
    untouched = sorted(os.listdir(f"{table}/init_date=2024-06-01"))
    # Each call goes on from the checkpoint, as after a restart. The older message counts, but doesn't win.
    second = arrive((4, "E-A", 0, 4, 9), (5, "E-A", 0, 4, 5), (6, "E-A", 1, 4, 7), (1, "E-A", 0, 4, 6))
    assert second == [("E-A", 0, 4, 3), ("E-A", 1, 6, 2), ("E-B", 0, 3, 1)]
    assert sorted(os.listdir(f"{table}/init_date=2024-06-01")) == untouched


def test_fields_are_cropped_to_the_cells_of_a_box(spark):
    domains = spark.createDataFrame([("E-A", "A", "ensemble", 10.0, -5.0, 1.0, 1.0, 6, 5, None)], INPUTS["domains"])
    tile = lambda x: ("E-A", x, 0, "forecast", MAY, 0, 1, 3, [float(100 * x + i) for i in range(15)])
    accepted = spark.createDataFrame([tile(0), tile(3)], "grid_id string, x_off int, y_off int, stream string, init_date date, member int, forecast_month int, width int, vals array<double>")
    box = spark.createDataFrame([("A", 9.0, -3.0, 11.0, -2.0)], "country string, west double, south double, east double, north double")
    inside = F.col("lon").between(9, 11) & F.col("lat").between(-3, -2)
    cropped = I.explode_cells(I.crop_fields(accepted, I.index_ranges(domains, box)), domains)
    assert rows(cropped.where(inside)) == rows(I.explode_cells(accepted, domains).where(inside))
    assert cropped.count() == 6
