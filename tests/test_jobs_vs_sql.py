"""Jobs compared with their reference SQL (run by DuckDB) on the small and odd table sets."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from hourglass.plans import carriers, daily_runs, loads

TABLES = (
    "feed_records feed_datasets load_ledger revenue_restatements advertisers advertiser_source "
    "deal_terms cost_schedules tenants carriers fx_quotes job_log_lines storage_files partition_locations"
).split()


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def duck_rows(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], Counter(tuple(canon(x) for x in r) for r in res.fetchall())


@pytest.mark.parametrize("job,sql", [
    (daily_runs.successive_daily_loads, daily_runs.SUCCESSIVE_DAILY_LOADS_SQL),
    (daily_runs.successive_local_rollups, daily_runs.SUCCESSIVE_LOCAL_ROLLUPS_SQL),
], ids=["loads", "local_rollups"])
def test_runs_of_successive_days_match_reference_sql(spark, data_root, job, sql):
    tables_dir = os.path.join(data_root, "sf0.001")
    df = job(spark, tables_dir)
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols and Counter(tuple(canon(x) for x in r) for r in df.collect()) == expected


def test_feed_load_holds_every_loadable_row_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    df = loads.hourly_feed_load(spark, tables_dir)
    rows = df.collect()
    assert len({r.rowid for r in rows}) == len(rows)
    got = Counter(tuple(canon(x) for x in r[1:]) for r in rows)
    _, expected = duck_rows(loads.HOURLY_FEED_LOAD_ROWS_SQL, tables_dir)
    assert got == expected
