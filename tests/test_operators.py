"""Hand-derived cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dryspell.functions import alerts as A
from dryspell.functions import time as T
from dryspell.functions.numeric import round2_half_even, trunc_toward_zero
from dryspell.operators import ensemble as E
from dryspell.operators import events as EV
from dryspell.operators import grid as G
from dryspell.operators import history as H
from dryspell.operators import regional as R
from dryspell.operators import spatial as S
from dryspell.operators import zonal as Z
from dryspell.plans import forecasts as FP
from tests.conftest import assert_same_rows

D = dt.date


def test_rate_to_mm_day_basis(spark):
    rows = [("g", "hindcast", D(1991, 3, 1), 0, fm, 0, 0, 1e-8) for fm in range(1, 7)]
    df = spark.createDataFrame(rows, "grid_id string, stream string, init_date date, member int, forecast_month int, x int, y int, tprate double")
    got = [r.mm for r in E.to_mm(df).orderBy("forecast_month").collect()]
    assert got == pytest.approx([26.784, 25.92, 26.784, 25.92, 26.784, 26.784])


def test_rolling_3m_shifted_and_forward(spark):
    rows = [("g", "forecast", D(2024, 3, 1), 0, fm, 0, 0, float(2 ** (fm - 1))) for fm in range(1, 7)]
    df = spark.createDataFrame(rows, "grid_id string, stream string, init_date date, member int, forecast_month int, x int, y int, mm double")
    shifted = [r.mm3 for r in E.rolling_3m(df).orderBy("forecast_month").collect()]
    forward = [r.mm3 for r in E.rolling_3m(df, window="forward").orderBy("forecast_month").collect()]
    assert shifted == [4, 12, 28, 56, 48, 32]
    assert forward == [7, 14, 28, 56, 48, 32]


def test_rolling_3m_missing_months_and_nulls(spark):
    # made-up series with a gap (month 4 absent) and a NULL at month 5
    rows = [("g", "forecast", D(2024, 3, 1), 0, fm, 0, 0, v) for fm, v in [(1, 1.0), (2, 2.0), (3, 4.0), (5, None), (6, 32.0)]]
    df = spark.createDataFrame(rows, "grid_id string, stream string, init_date date, member int, forecast_month int, x int, y int, mm double")
    got = {r.forecast_month: r.mm3 for r in E.rolling_3m(df).collect()}
    assert got == {1: 4.0, 2: 4.0, 3: 4.0, 5: 32.0, 6: 32.0}


def _model(spark, rows):
    return spark.createDataFrame(
        rows,
        "grid_id string, stream string, init_date date, member int, forecast_month int, x int, y int, value double, tercile_q double",
    )


def test_cell_tercile_interpolates(spark):
    rows = [("g", "hindcast", D(1990 + i, 3, 1), 0, 1, 0, 0, float(10 * i), 0.33) for i in range(1, 11)]
    rows.append(("g", "hindcast", D(2001, 3, 1), 1, 1, 0, 0, None, 0.33))
    rows += [("g", "hindcast", D(1991, 3, 1), 0, 1, 1, 0, None, 0.33)]
    out = {(r.x, r.y): r for r in E.cell_tercile(_model(spark, rows)).collect()}
    assert out[(0, 0)].tercile == pytest.approx(39.7)
    assert out[(0, 0)].n_values == 10
    assert out[(1, 0)].tercile is None and out[(1, 0)].n_values == 0


def test_approx_tercile_rank_error(spark):
    vals = list(np.random.default_rng(3).normal(50, 10, 800))
    rows = [("g", "hindcast", D(1991 + i % 30, 3, 1), i, 1, 0, 0, float(v), 0.33) for i, v in enumerate(vals)]
    got = E.approx_cell_tercile(_model(spark, rows)).collect()[0].tercile
    s = np.sort(vals)
    rank = np.searchsorted(s, got)
    assert abs(rank - 0.33 * (len(s) - 1)) <= 0.01 * len(s) + 1


def test_tercile_probability_counts_null_members(spark):
    rows = [("g", "forecast", D(2024, 3, 1), m, 1, 0, 0, v, 0.33) for m, v in enumerate([30.0, 40.0, 50.0, None])]
    model = _model(spark, rows)
    terc = spark.createDataFrame([("g", 3, 1, 0, 0, 40.0)], "grid_id string, init_month int, forecast_month int, x int, y int, tercile double")
    members = spark.createDataFrame([("g", D(2024, 3, 1), 4)], "grid_id string, init_date date, n_members long")
    got = E.tercile_probability(model, terc, members).collect()[0]
    assert got.probability == 0.5 and got.lead_time == 0


def test_regional_mean_weights_by_latitude(spark):
    model = spark.createDataFrame(
        [("C", "g", "forecast", D(2024, 3, 1), 0, 1, x, 0, v) for x, v in [(0, 10.0), (1, 40.0), (2, None)]],
        "country string, grid_id string, stream string, init_date date, member int, forecast_month int, x int, y int, value double",
    )
    cells = spark.createDataFrame(
        [("C", 1, "g", 0, 0, 0.0, 0.0), ("C", 1, "g", 1, 0, 0.0, 60.0), ("C", 1, "g", 2, 0, 0.0, 30.0)],
        "country string, climate_region_code int, grid_id string, x int, y int, lon double, lat double",
    )
    assert R.regional_mean(model, cells).collect()[0].value == pytest.approx(20.0)


def test_regional_mean_sums_within_arrays(spark):
    """Two tiles of a grid row, a missing value, and a region that no tile reaches."""
    day = D(2024, 3, 1)
    rows = spark.createDataFrame(
        [("C", "g", "forecast", day, 0, 1, 0, 0, [10.0, 40.0]), ("C", "g", "forecast", day, 0, 1, 2, 0, [None, 70.0])],
        "country string, grid_id string, stream string, init_date date, member int, forecast_month int, x_off int, y int, vals array<double>",
    )
    cells = spark.createDataFrame(
        [("C", 1, "g", 0, 0, 0.0, 0.0), ("C", 1, "g", 1, 0, 0.0, 60.0), ("C", 1, "g", 2, 0, 0.0, 30.0), ("C", 2, "g", 2, 0, 0.0, 30.0), ("C", 3, "g", 4, 0, 0.0, 0.0)],
        "country string, climate_region_code int, grid_id string, x int, y int, lon double, lat double",
    )
    means = R.regional_mean(rows, cells)
    assert {r.climate_region_code: r.value for r in means.collect()} == {1: pytest.approx(20.0), 2: None}
    assert "Generate" not in means._jdf.queryExecution().executedPlan().toString()


def test_regional_thresholds_quantiles(spark):
    df = spark.createDataFrame(
        [("C", 1, D(1990 + i, 3, 1), 0, 1, float(10 * i)) for i in range(1, 11)],
        "country string, climate_region_code int, init_date date, member int, forecast_month int, centred double",
    )
    r = R.regional_thresholds(df).collect()[0]
    assert (r["min"], r.tercile_lower, r.tercile_upper, r["max"]) == pytest.approx((10, 40, 70, 100))


def test_upsample_blocks(spark):
    dom = spark.createDataFrame(
        [("E-C", "C", "ensemble", 0.0, 0.0, 1.0, 1.0, 3, 1, None)],
        "grid_id string, country string, kind string, lon0 double, lat0 double, dx double, dy double, nx int, ny int, nodata double",
    )
    xs, _ = G.axis_tables(S.fine_grids(dom))
    counts = sorted((r.cx, r["count"]) for r in xs.groupBy("cx").count().collect())
    assert counts == [(0, 8), (1, 14), (2, 8)]


def _unit_grid(spark, n=3):
    return spark.createDataFrame(
        [("C", "g", 0.0, 0.0, 1.0, 1.0, n, n)],
        "country string, grid_id string, west double, south double, sx double, sy double, ncols int, nrows int",
    )


def _zone(spark, rings, pcode="Z"):
    return spark.createDataFrame(
        [("C", pcode, [[[list(map(float, p)) for p in ring] for ring in rings]])],
        "country string, pcode string, geometry array<array<array<array<double>>>>",
    )


def test_small_square_touches_one_cell(spark):
    sq = [(0.1, 0.1), (0.4, 0.1), (0.4, 0.4), (0.1, 0.4), (0.1, 0.1)]
    z, g = _zone(spark, [sq]), _unit_grid(spark)
    assert S.cover_centre(z, g, ["pcode"]).count() == 0
    assert [(r.i, r.j) for r in S.cover_touched(z, g, ["pcode"]).collect()] == [(0, 0)]


L_SHAPE = [(0.1, 0.1), (2.9, 0.1), (2.9, 0.9), (0.9, 0.9), (0.9, 2.9), (0.1, 2.9), (0.1, 0.1)]


def test_l_shape_window_and_trigger(spark):
    z, g = _zone(spark, [L_SHAPE]), _unit_grid(spark)
    touched = S.cover_touched(z, g, ["pcode"])
    assert sorted((r.i, r.j) for r in touched.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (2, 0)]
    cells = spark.createDataFrame(
        [("C", "g", i, j, i, j, True) for i in range(3) for j in range(3)],
        "country string, grid_id string, xf int, yf int, cx int, cy int, inside boolean",
    )
    cv = spark.createDataFrame(
        [("g", "C", D(2024, 3, 1), 1, i, j, 0.6 if j == 0 else 0.2) for i in range(3) for j in range(3)],
        "grid_id string, country string, init_date date, forecast_month int, cx int, cy int, probability double",
    )
    thr = spark.createDataFrame(
        [("C", D(2024, 3, 1), "baseline", 0.4, 0.4)],
        "country string, init_date date, scenario string, p_admin double, area_min double",
    )
    w = Z.zone_weights(touched, cells, ["pcode"])
    windows = Z.zone_windows(touched, cells, ["pcode"])
    vals = Z.zone_values(w, cv, ["pcode"])
    st = Z.zonal_stats(vals, windows, thr, ["pcode"]).collect()[0]
    assert (st.n_touched, st.window_cells, st.n_above) == (5, 9, 3)
    assert st.likelihood == 0.6
    assert st.triggered == 0 and st.share == pytest.approx(3 / 9)
    probs = Z.sorted_probs(vals, ["pcode"]).collect()[0].probs
    assert probs == [0.2, 0.2, 0.6, 0.6, 0.6]


def _inside(px, py, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 <= py < y2) or (y2 <= py < y1):
                xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if px < xc:
                    inside = not inside
    return inside


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_centre_cover_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    # star-shaped outer ring plus a hole and an island, all made up for the test
    k = 9
    ang = np.sort(rng.uniform(0, 2 * np.pi, k))
    rad = rng.uniform(2.0, 6.5, k)
    outer = [(float(7.03 + r * np.cos(a)), float(7.07 + r * np.sin(a))) for a, r in zip(ang, rad)]
    outer.append(outer[0])
    hole = [(6.21, 6.33), (7.77, 6.41), (7.69, 7.83), (6.29, 7.71), (6.21, 6.33)]
    island = [(12.2, 12.3), (13.7, 12.4), (13.1, 13.8), (12.2, 12.3)]
    z = spark.createDataFrame(
        [("C", "Z", [[[list(p) for p in outer], [list(p) for p in hole]], [[list(p) for p in island]]])],
        "country string, pcode string, geometry array<array<array<array<double>>>>",
    )
    g = _unit_grid(spark, 15)
    got = {(r.i, r.j) for r in S.cover_centre(z, g, ["pcode"]).collect()}
    want = {
        (i, j)
        for i in range(15)
        for j in range(15)
        if _inside(i + 0.5, j + 0.5, [outer, hole]) or _inside(i + 0.5, j + 0.5, [island])
    }
    assert got == want
    touched = {(r.i, r.j) for r in S.cover_touched(z, g, ["pcode"]).collect()}
    assert want <= touched


def test_alert_classes(spark):
    levels = [("min", 0.65), ("med", 0.75), ("max", 0.85)]
    df = spark.createDataFrame(
        [(v, t, levels) for v, t in [(0.64, 0), (0.65, 1), (0.75, 0), (0.9, 1), (None, 1)]],
        "lik double, trig int, levels array<struct<alert_class:string,threshold:double>>",
    )
    out = df.select(
        A.by_probability(F.col("lik"), F.col("levels")).alias("p"), A.by_trigger(F.col("trig"), F.col("levels")).alias("t")
    ).collect()
    assert [r.p for r in out] == ["no", "min", "med", "max", "no"]
    assert [r.t for r in out] == ["no", "max", "no", "max", "max"]


def test_alert_ties(spark):
    levels = [("a", 0.7), ("b", 0.7)]
    df = spark.createDataFrame([(0.8, 1, levels)], "lik double, trig int, levels array<struct<alert_class:string,threshold:double>>")
    r = df.select(A.by_probability(F.col("lik"), F.col("levels")).alias("p"), A.by_trigger(F.col("trig"), F.col("levels")).alias("t")).collect()[0]
    assert (r.p, r.t) == ("b", "a")


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 10, 0), D(2024, 2, 1), 0.575, 33.9, -4.7)],
        "ts timestamp, m date, x double, w double, s double",
    )
    r = df.select(
        T.move_to_month(F.col("ts"), F.col("m")).alias("moved"),
        round2_half_even(F.col("x")).alias("r"),
        H.record_id(F.lit("A1"), F.lit(dt.datetime(2024, 3, 5, 12, 0)), F.lit(2)).alias("rid"),
        EV.event_name(F.lit("National"), F.lit("MAM")).alias("e1"),
        EV.event_name(F.lit("Coast"), F.lit("OND")).alias("e2"),
        trunc_toward_zero(F.col("w") - 1).alias("west"),
        trunc_toward_zero(F.col("s") - 1).alias("south"),
    ).collect()[0]
    assert r.moved == dt.datetime(2024, 2, 29, 10, 0)
    assert r.r == 0.57
    assert r.rid == "A1_2024-03-05T12:00:00_2"
    assert (r.e1, r.e2) == ("MAM_National", "Coast OND_Coast")
    assert (r.west, r.south) == (32, -5)


def test_preseason_month_wraps_year(spark):
    cal = spark.createDataFrame(
        [("C", 1, 9, 0, "OND", 1), ("C", 1, 11, 0, "OND", 0), ("C", 1, 2, 0, "OND", 0)],
        "country string, climate_region_code int, month int, position int, season string, lead_time int",
    )
    ev = spark.createDataFrame(
        [("C", 1, D(2024, 11, 1), 0, "OND"), ("C", 1, D(2025, 2, 1), 0, "OND")],
        "country string, climate_region_code int, run_month date, lead_time int, season string",
    )
    got = sorted(r.preseason for r in EV.preseason_months(ev, cal).collect())
    assert got == [D(2024, 9, 1), D(2024, 9, 1)]


def test_active_events_rule(spark):
    fb = spark.createDataFrame(
        [("C", c, D(2024, 3, 1), 0, "MAM", 0, pt) for c, pt in [(1, True), (2, False), (3, None), (4, None)]],
        "country string, climate_region_code int, run_month date, lead_time int, season string, last_entry_lead int, preseason_triggered boolean",
    )
    st = spark.createDataFrame(
        [("C", c, D(2024, 3, 1), 0, "trigger") for c in (2, 3)],
        "country string, climate_region_code int, run_month date, lead_time int, status string",
    )
    names = spark.createDataFrame([("C", 1, "R", "MAM", "x")], "country string, climate_region_code int, climate_region_name string, season string, event_name string")
    kept = sorted(r.climate_region_code for r in EV.active_events(fb, st, names).collect())
    assert kept == [1, 3]


def test_attach_population(spark):
    trig = spark.createDataFrame(
        [("C", "A", D(2024, 3, 1), 0, "baseline", t) for t in (1,)] + [("C", "B", D(2024, 3, 1), 0, "baseline", 0)],
        "country string, pcode string, init_date date, lead_time int, scenario string, triggered int",
    )
    sums = spark.createDataFrame(
        [("C", "A", D(2024, 3, 1), 0, "baseline", 10.6 + 20.7, 100.0), ("C", "B", D(2024, 3, 1), 0, "baseline", 31.3, 100.0)],
        "country string, pcode string, init_date date, lead_time int, scenario string, affected double, total double",
    )
    out = {r.pcode: (r.pop_affected, r.pop_affected_perc) for r in FP.attach_population(trig, sums).collect()}
    assert out == {"A": (31, 31.0), "B": (0, 0.0)}


def test_cumulative_extent_and_runs(spark):
    flags = [0, 1, 0, 0, 1, 0]
    layers = spark.createDataFrame(
        [("C", D(2024, 3, 1), lead, 0, 0, 0.5, f) for lead, f in enumerate(flags)]
        + [("C", D(2024, 3, 1), 0, x, 1, 0.5, 1) for x in (0, 1, 2, 4, 5, 7)],
        "country string, init_date date, lead_time int, xf int, yf int, probability double, extent int",
    )
    cum = [r.extent_cum for r in G.cumulative_extent(layers.where("yf = 0")).orderBy("lead_time").collect()]
    assert cum == [0, 1, 1, 1, 1, 1]
    runs = sorted((r.x_from, r.x_to) for r in G.extent_runs(layers.where("yf = 1")).collect())
    assert runs == [(0, 2), (4, 5), (7, 7)]


def test_upsert_last_write_wins(spark):
    old = spark.createDataFrame([("k1", 1, 1.0), ("k2", 1, 2.0)], "k string, w int, v double")
    new = spark.createDataFrame([("k1", 2, 9.0), ("k3", 2, 3.0)], "k string, w int, v double")
    got = sorted((r.k, r.v) for r in H.upsert(old, new, ["k"], ["w"]).collect())
    assert got == [("k1", 9.0), ("k2", 2.0), ("k3", 3.0)]


def test_weighted_median_even_and_odd(spark):
    df = spark.createDataFrame(
        [("a", 0.2, 2), ("a", 0.6, 3), ("b", 0.5, 1), ("b", 0.65, 1), ("c", None, 4)],
        "z string, val double, w long",
    )
    got = {r.z: r.median for r in Z.weighted_median(df, ["z"]).collect()}
    assert got["a"] == 0.6 and got["b"] == pytest.approx(0.575) and "c" not in got


def test_threshold_curves_answer_any_threshold(spark):
    draw, day = np.random.default_rng(4), dt.date(2024, 3, 1)
    cells = [("C", f"Z{i % 5}", day, 1 + i % 2, None if i % 11 == 0 else float(draw.integers(0, 8)) / 8, int(draw.integers(1, 4))) for i in range(200)]
    cells.append(("C", "Z9", day, 1, None, 3))
    values = spark.createDataFrame(cells, "country string, pcode string, init_date date, forecast_month int, val double, w long")
    values = values.groupBy("country", "pcode", "init_date", "forecast_month", "val").agg(F.sum("w").alias("w"))
    size = defaultdict(int)
    for _, zone, _, month, _, w in cells:
        size[zone] += w
    windows = spark.createDataFrame([("C", zone, n) for zone, n in size.items()], "country string, pcode string, window_cells long")
    limits = [-1.0, 0.0, 0.125, 0.3, 0.875, 2.0]
    thresholds = spark.createDataFrame([("C", day, str(p), p, 0.2) for p in limits], "country string, init_date date, scenario string, p_admin double, area_min double")
    found = Z.curve_triggers(Z.threshold_curves(values, windows, ["pcode"]), thresholds, ["pcode"]).collect()
    assert len(found) == 11 * len(limits)
    for r in found:
        above = sum(w for _, zone, _, month, p, w in cells if (zone, month - 1) == (r.pcode, r.lead_time) and p is not None and p > float(r.scenario))
        assert (r.n_above, r.triggered) == (above, int(above / size[r.pcode] > 0.2))


def test_inverted_clip_keeps_the_outside(spark):
    day = dt.date(2024, 3, 1)
    values = spark.createDataFrame([("E-C", day, 2, x, 0, p) for x, p in enumerate([0.1, 0.2, None, 0.4])], "grid_id string, init_date date, forecast_month int, xf int, yf int, probability double")
    fine = spark.createDataFrame([("E-C", "C")], "grid_id string, country string")
    inside = spark.createDataFrame([("C", 1, 0)], "country string, i int, j int")
    assert {r.xf: (r.lead_time, r.probability) for r in G.outside_outlines(values, fine, inside).collect()} == {0: (1, 0.1), 1: (1, 0.0), 2: (1, None), 3: (1, 0.4)}


def test_statistics_of_grid_rows_equal_those_of_cells(spark):
    """Two overlapping tiles with a missing value: every cell gets the values of both."""
    fields = [
        ("g", 0, 0, "hindcast", D(1991 + i, 3, 1), 0, m, 2, [1e-9 * (i + m), 2e-9 * i, None, float("nan") if i == 1 else 3e-9])
        for i in range(4) for m in range(1, 7)
    ] + [("g", 1, 1, "hindcast", D(1991, 3, 1), 0, 1, 1, [7e-9])]
    fields = spark.createDataFrame(
        fields, "grid_id string, x_off int, y_off int, stream string, init_date date, member int, forecast_month int, width int, vals array<double>"
    )
    settings = spark.createDataFrame([("C", 3, 0.4, 0.33)], "country string, window_months int, p_min double, tercile_q double")
    grids = spark.createDataFrame([("g", "C")], "grid_id string, country string")
    for months in (1, 3):
        rows = E.model_rows(fields, settings.withColumn("window_months", F.lit(months)), grids)
        by_row, by_cell = (sorted(map(tuple, E.cell_tercile(x).collect())) for x in (rows, E.model_cells(rows)))
        assert by_row == by_cell and len(by_row) == 24
        assert {r[-1] for r in by_row if r[3:5] == (0, 1)} == {0}
    values = {(r.forecast_month, r.x, r.y): r.value for r in E.model_cells(rows).where("year(init_date) = 1992").collect()}
    mm = {3: 4e-9 * 31 * 86400000, 4: 5e-9 * 30 * 86400000, 5: 6e-9 * 31 * 86400000, 6: 7e-9 * 31 * 86400000}
    assert values[2, 0, 0] == pytest.approx(mm[3] + mm[4]) and values[6, 0, 0] == pytest.approx(mm[6]) and values[4, 1, 1] is None


def test_rasters_hold_the_values_of_the_fine_layers(spark):
    """A window of 3 x 2 fine cells with a cell outside the outline and a missing value."""
    day = D(2024, 3, 1)
    cells = spark.createDataFrame(
        [("C", "g", 4, 7, 0, 0, True), ("C", "g", 5, 7, 1, 0, True), ("C", "g", 6, 7, 1, 0, False), ("C", "g", 4, 8, 0, 1, True), ("C", "g", 5, 8, 1, 1, True), ("C", "g", 6, 8, 1, 1, True)],
        "country string, grid_id string, xf int, yf int, cx int, cy int, inside boolean",
    )
    values = [(0, 0, 0.9), (1, 0, 0.3), (0, 1, None), (1, 1, 0.6)]
    cv = spark.createDataFrame([("g", day, m, "C", x, y, p and p / m) for m in (1, 2) for x, y, p in values], "grid_id string, init_date date, forecast_month int, country string, cx int, cy int, probability double")
    fine = spark.createDataFrame([("g", "C", 10.0, 20.0, 0.5, 0.25, 2, 2)], "grid_id string, country string, west double, south double, fdx double, fdy double, nx int, ny int")
    for limit in (0.4, -0.1):
        thresholds = spark.createDataFrame([("C", day, limit)], "country string, init_date date, p_grid double")
        tiles = {(r.lead_time, r.layer): r for r in G.raster_tiles(G.layer_arrays(cells, cv, thresholds, fine), fine).collect()}
        layers = G.probability_layers(cells, cv, thresholds).orderBy("yf", "xf").collect()
        for lead in (0, 1):
            for layer in ("probability", "extent"):
                assert tiles[lead, layer].vals == [r[layer] for r in layers if r.lead_time == lead]
    tile = tiles[0, "probability"]
    assert len(tiles) == 4 and (tile.west, tile.south, tile.width, tile.height) == (12.0, 21.75, 3, 2)


def test_terciles_need_no_exchange_after_the_choice_of_fields(spark):
    fields = spark.createDataFrame([], "field_id long, received_ts timestamp, grid_id string, x_off int, y_off int, stream string, init_date date, member int, forecast_month int, width int, vals array<double>")
    settings = spark.createDataFrame([("C", 3, 0.4, 0.33)], "country string, window_months int, p_min double, tercile_q double")
    grids = spark.createDataFrame([("g", "C")], "grid_id string, country string")
    accepted = fields.withColumn("init_month", F.month("init_date")).repartition("grid_id", "init_month")
    terciles = E.cell_tercile(E.model_rows(accepted, F.broadcast(settings), F.broadcast(grids)))
    assert "ENSURE_REQUIREMENTS" not in terciles._jdf.queryExecution().executedPlan().toString()


def test_grouped_model_rainfall_needs_no_exchange_for_terciles(spark, tmp_path):
    """Three hindcast years and two forecast members over two tiles of a grid row."""
    days = [("hindcast", D(y, 3, 1), 0, v) for y, v in ((1991, 1.0), (1992, 2.0), (1993, 3.0))] + [("forecast", D(2024, 3, 1), m, v) for m, v in ((0, 1.0), (1, 9.0))]
    rows = spark.createDataFrame(
        [("C", "g", s, d, 3, m, 1, x, 0.4, 0.5, 0, [v + x, None]) for s, d, m, v in days for x in (0, 2)],
        "country string, grid_id string, stream string, init_date date, init_month int, member int, forecast_month int, x_off int, p_min double, tercile_q double, y int, vals array<double>",
    )
    members = spark.createDataFrame([("g", D(2024, 3, 1), 2)], "grid_id string, init_date date, n_members long")
    E.model_groups(rows).write.parquet(str(tmp_path / "groups"))
    groups = spark.read.parquet(str(tmp_path / "groups"))
    terciles = E.cell_tercile(groups)
    assert "Exchange" not in terciles._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(terciles.collect(), E.cell_tercile(rows).collect())
    assert {r.x: r.tercile for r in terciles.collect()} == {0: 2.0, 1: None, 2: 4.0, 3: None}
    found = E.tercile_probability(groups, terciles, members)
    assert {r.x: r.probability for r in found.collect()} == {0: 0.5, 1: 0.0, 2: 0.5, 3: 0.0}
    assert_same_rows(E.grouped_rows(groups).select(*rows.columns).collect(), rows.collect())


def test_fine_cells_stay_where_they_are(spark):
    """Only fine cells and coarse values are brought together, however large the tables are."""
    cells = spark.createDataFrame([], "country string, grid_id string, xf int, yf int, cx int, cy int, inside boolean")
    cv = spark.createDataFrame([], "grid_id string, init_date date, forecast_month int, country string, cx int, cy int, probability double")
    thresholds = spark.createDataFrame([], "country string, init_date date, p_grid double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = G.probability_layers(cells, cv, thresholds)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
