"""Jobs against their DuckDB reference SQL over the shared test tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from dryspell import sql as refsql
from dryspell.plans import jobs
from tests.conftest import assert_same_rows

KEYS = {
    "ingest_ensemble_fields": 8,
    "rate_to_mm": 7,
    "cell_tercile": 5,
    "tercile_probability": 6,
    "climatology_mean": 5,
    "ensemble_mean": 5,
    "effective_runs": 2,
    "month_bounds": 1,
    "season_calendar_entries": 4,
    "event_name": 4,
    "valid_time": 2,
}


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r) for r in rows]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", refsql.names())
def test_matches_reference_sql(spark, data_dir, name, sf):
    root = os.path.join(data_dir, sf)
    if not os.path.isdir(root):
        pytest.skip(f"no {sf} tables")
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root, refsql.load(name))
    assert_same_rows(got, want, KEYS.get(name))
