"""Reviews of past forecasts: hand-made rows, and comparisons with plainer ways over the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dryspell.operators import events as EV
from dryspell.operators import history as H
from dryspell.streaming import fields as SF


def month(m, year=2024):
    return dt.date(year, m, 1)


def test_snapshot_changes_compare_the_same_target_month(spark):
    rows = [
        ("C", month(1), 2, "C1", 2, 1, "max"),  # March, seen from January
        ("C", month(1), 2, "C1", 1, 0, "no"),  # February, no longer forecast in March
        ("C", month(3), 2, "C1", 0, 0, "no"),  # March, seen from March: February has no snapshot
        ("C", month(3), 2, "C1", 1, 1, "max"),  # April, seen once only
        ("C", month(1), 2, "C2", 2, 0, None),
        ("C", month(3), 2, "C2", 0, 0, None),  # unchanged
        ("D", month(1), 2, "C1", 0, 1, "max"),
    ]
    schema = "country string, run_month date, adm_level int, pcode string, lead_time int, triggered int, alert_class string"
    found = [tuple(r) for r in H.snapshot_changes(spark.createDataFrame(rows, schema)).collect()]
    assert found == [("C", month(3), month(1), 2, "C1", month(3), 0, 1, 0, "max", "no")]


def test_season_warnings_count_runs_before_the_season(spark):
    expected = [("C", 1, month(m), lead, "MAM", 1) for m, lead in ((12, 3), (1, 2), (2, 1), (3, 0))]
    expected = [(c, r, month(12, 2023) if m == month(12) else m, *rest) for c, r, m, *rest in expected]
    status = [("C", 1, month(12, 2023), 3, "alert"), ("C", 1, month(1), 2, "trigger"), ("C", 1, month(3), 0, "trigger")]
    found = EV.season_warnings(
        spark.createDataFrame(expected, "country string, climate_region_code int, run_month date, lead_time int, season string, last_entry_lead int"),
        spark.createDataFrame(status, "country string, climate_region_code int, run_month date, lead_time int, status string"),
    )
    assert [tuple(r) for r in found.collect()] == [("C", 1, "MAM", month(3), 3, 2, 1, 3, 2, "no")]


def test_amounts_of_a_season_under_way_come_from_before_it(spark):
    event = "country string, climate_region_code int, run_month date, lead_time int"
    active = spark.createDataFrame([("C", 1, month(4), 0, "MAM", "event", 2)], f"{event}, season string, event_name string, last_entry_lead int")
    preseason = spark.createDataFrame([("C", 1, month(4), 0, month(2))], f"{event}, preseason date")
    members = spark.createDataFrame([("C", 1, 2, "C1"), ("C", 1, 1, "C0"), ("C", 1, 2, "C2")], "country string, climate_region_code int, adm_level int, pcode string")
    levels = spark.createDataFrame([("C", 2)], "country string, adm_level int")
    admin = spark.createDataFrame(
        [("C", 2, "C1", month(2), 2, 70, 1, 0), ("C", 2, "C1", month(2), 0, 5, 1, 0), ("C", 2, "C1", month(4), 2, 9, 1, 1)],
        "country string, adm_level int, pcode string, init_date date, lead_time int, pop_affected long, triggered int, forecast_trigger int",
    )
    found = {(r.source_month, r.pcode, r.indicator, r.amount) for r in EV.in_season_exposure(active, preseason, members, admin, levels).collect()}
    assert found == {(month(2), "C1", i, a) for i, a in (("population_affected", 70.0), ("forecast_severity", 1.0), ("forecast_trigger", 0.0))}


def test_stream_resumes_with_late_repeated_and_truncated_messages(spark, tmp_path):
    # Made-up messages of one tile in two files, with a restart between them.
    schema = "field_id long, grid_id string, stream string, init_date date, member int, forecast_month int, x_off int, y_off int, vals array<double>, received_ts timestamp"

    def file(rows):
        data = [(i, "E-C", "forecast", month(3), member, 1, 0, 0, vals, dt.datetime(2024, 3, day)) for i, member, vals, day in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run():
        messages = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        SF.start(messages, str(tmp_path / "fields"), str(tmp_path / "checkpoint")).awaitTermination()
        found = SF.accepted(spark, str(tmp_path / "fields")).collect()
        return {(r.member, r.field_id, r.n_messages) for r in found}

    file([(1, 0, [1.0], 5), (1, 0, [1.0], 5), (2, 1, [1.0], 5)])
    assert run() == {(0, 1, 1), (1, 2, 1)}
    file([(1, 0, [1.0], 5), (3, 0, [1.0, 2.0], 9), (4, 0, [3.0, 4.0], 7), (5, 0, [1.0], 20)])
    assert run() == run() == {(0, 3, 4)}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _inside(x, y, geometry):
    crossings = 0
    for polygon in geometry:
        for ring in polygon:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return crossings % 2 == 1
