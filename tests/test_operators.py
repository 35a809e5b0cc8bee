import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from hourglass.operators import datasets as ds
from hourglass.operators.dimensions import key_columns, resolve_code_lists, upsert
from hourglass.operators.facts import assign_keys
from hourglass.operators.logs import error_records
from hourglass.operators.positions import group_positions
from hourglass.operators.revenue import allocate_pro_rata
from hourglass.sources.tables import SCHEMAS

H = dt.datetime(2024, 3, 1)


def manifest(spark, rows):
    """Made-up manifest rows: (feed, listing_pos, serial, status, hour, revision, record_count, created)."""
    out = []
    for i, (feed, pos, serial, status, hour, rev, rc, created) in enumerate(rows):
        out.append(Row(
            dataset_id=100 + i, feed_name=feed, listing_pos=pos, serial=serial, revision=rev, status=status,
            readable_interval=None, start_timestamp=H + dt.timedelta(hours=hour),
            end_timestamp=H + dt.timedelta(hours=hour + 1), date_created=created, record_count=rc,
            data_size=1, schema=Row(version=1, locator="x", name="x"), parts=[],
        ))
    return spark.createDataFrame(out, SCHEMAS["feed_datasets"])


def test_listing_is_cut_at_first_not_ready(spark):
    m = manifest(spark, [
        ("f", 1, 1, "READY", 5, 1, 1, H), ("f", 2, 2, "READY", 5, 2, 1, H),
        ("f", 3, 3, "PENDING", 5, 3, 1, H), ("f", 4, 4, "READY", 5, 4, 1, H),
    ])
    chosen = ds.latest_revisions(m).collect()
    assert [(r.serial, r.revisions_seen) for r in chosen] == [(2, 2)]


def test_arrivals(spark):
    hours = [10, 11, 13, 12, 13]
    m = manifest(spark, [("f", i, i, "READY", h, 1, 1, H) for i, h in enumerate(hours, 1)])
    got = [r.arrival for r in ds.classify_arrivals(m).orderBy("serial").collect()]
    assert got == ["first", "next", "gap", "republish", "republish"]


def test_backlog_stops_at_first_miss(spark):
    old = H - dt.timedelta(days=1)
    m = manifest(spark, [("f", i, i, "READY", h, 1, rc, old) for i, (h, rc) in enumerate([(10, 5), (11, 5), (12, 0), (13, 5)], 1)])
    ledger = spark.createDataFrame(
        [Row(ledger_id=1, job_name="j", feed_name="f", interval_start=H + dt.timedelta(hours=9), serial=0,
             dataset_id=1, revision=1, record_count=1, data_size=1, load_start=H, load_end=H, created_at=H)],
        SCHEMAS["load_ledger"],
    )
    row = ds.feed_backlog(m, ledger, H + dt.timedelta(days=2)).first()
    assert row.backlog == 2 and row.last_counted == H + dt.timedelta(hours=11)


def test_keys_are_dense_and_distinct_for_copies(spark):
    rows = [(i % 7,) for i in range(500)] + [(None,)] * 30
    df = spark.createDataFrame(rows, "v int").repartition(5)
    keys = [r.rowid for r in assign_keys(df, current_max=1000).collect()]
    assert sorted(keys) == list(range(1001, 1001 + len(rows)))
    neg = [r.rowid for r in assign_keys(df, current_min=-3, negative=True).collect()]
    assert sorted(neg) == list(range(-4 - len(rows) + 1, -3))


def test_keys_are_given_where_the_rows_are(spark, large_sides):
    keyed = assign_keys(spark.range(100).repartition(5))
    assert "SortMergeJoin" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_positions_split_a_hot_group(spark):
    # One key holds most rows, another is NULL.
    rows = [("hot",)] * 900 + [("cold",)] * 50 + [(None,)] * 50
    df = spark.createDataFrame(rows, "g string").repartition(6)
    got = group_positions(df, ["g"]).groupBy("g").agg(F.collect_list("position").alias("p")).collect()
    for r in got:
        assert sorted(r.p) == list(range(len(r.p)))


def test_upsert_keeps_untouched_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a", "old"), (2, "b", "keep"), (None, "c", "nullkey")], "k long, p string, v string")
    changes = spark.createDataFrame([(1, "a", "new", "x"), (3, "d", "added", "y"), (None, "c", "nullnew", "z")],
                                    "k long, p string, v string, extra string")
    got = sorted(((r.k, r.p, r.v, r.extra) for r in upsert(target, changes, ["k", "p"]).collect()), key=repr)
    expected = [(1, "a", "new", "x"), (3, "d", "added", "y"), (None, "c", "nullnew", "z"), (2, "b", "keep", None)]
    assert got == sorted(expected, key=repr)


def test_key_columns_by_convention():
    cols = ["ad_unit_deal_type_history_id", "ad_unit_nk", "version", "platform_id", "deal_type", "parent_id", "timezone_id"]
    assert key_columns(cols) == ["ad_unit_deal_type_history_id", "ad_unit_nk", "platform_id"]
    assert key_columns(["name", "value"]) == ["name"]


def test_code_lists_vote(spark):
    codes = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y"), ("d", "A")], "carrier_code string, carrier_name string")
    lists = spark.createDataFrame([("a,b,c",), ("a,c",), ("z",), ("",), ("a,a,c",), (" a,c",)], "carrier_codes string")
    got = {r.carrier_codes: (r.carrier_name, r.known_codes) for r in resolve_code_lists(lists, codes).collect()}
    assert got["a,b,c"] == ("X", 3)
    assert got["a,c"] == ("X", 2)  # tie goes to the smallest name
    assert got["z"] == ("Unknown - Unknown", 0)
    assert got[""] == ("Unknown - Unknown", 0)
    assert got["a,a,c"] == ("X", 2)  # a repeated code votes once
    assert got[" a,c"] == ("Y", 1)  # ' a' is not a known code


def brute_force_allocation(amount_cents, weights, ties):
    total = sum(weights)
    eff = weights if total > 0 else [1] * len(weights)
    tw = sum(eff)
    base = [amount_cents * w // tw for w in eff]
    rem = [amount_cents * w - b * tw for w, b in zip(eff, base)]
    k = amount_cents - sum(base)
    order = sorted(range(len(weights)), key=lambda i: (-rem[i], ties[i]))
    for i in order[:k]:
        base[i] += 1
    return base


def test_allocation_exact_to_the_cent(spark):
    df = spark.createDataFrame(
        [("g", Decimal("100.00"), 5, i, 1) for i in range(3)], "g string, amt decimal(18,2), w long, rid long, did long"
    )
    got = sorted(float(r.allocated) for r in allocate_pro_rata(df, ["g"], "amt", "w", ["rid", "did"]).collect())
    assert got == [33.33, 33.33, 33.34]

    rnd = random.Random(7)
    rows, expected = [], {}
    for g in range(6):
        n = rnd.randint(1, 40)
        amount = Decimal(rnd.randint(0, 100000)) / 100
        weights = [rnd.choice([0, 0, 1, 2, 3, 7, None]) for _ in range(n)]
        if g == 0:
            weights = [0] * n  # all zero: equal split
        ids = list(range(n))
        rnd.shuffle(ids)
        cents = brute_force_allocation(int(amount * 100), [w or 0 for w in weights], [(i, 0) for i in ids])
        for w, rid, c in zip(weights, ids, cents):
            rows.append((f"g{g}", amount, w, rid, 0))
            expected[(f"g{g}", rid)] = c
    df = spark.createDataFrame(rows, "g string, amt decimal(18,2), w long, rid long, did long").repartition(4)
    got = {(r.g, r.rid): int(r.allocated * 100) for r in allocate_pro_rata(df, ["g"], "amt", "w", ["rid", "did"]).collect()}
    assert got == expected


def test_error_records_with_continuations(spark):
    # Made-up log lines for the test.
    lines = [
        ("a.log", 1, "orphan continuation"),
        ("a.log", 2, "[2024-03-01 00:00:00] INFO: started"),
        ("a.log", 3, "[2024-03-01 00:00:01] ERROR: Error: first"),
        ("a.log", 4, "  trace 1"),
        ("a.log", 5, "[2024-03-01 00:00:02] ERROR: Error: second"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = sorted((r.line_no, r.message) for r in error_records(df).collect())
    assert got == [
        (3, "[2024-03-01 00:00:01] ERROR: Error: first\n  trace 1"),
        (5, "[2024-03-01 00:00:02] ERROR: Error: second"),
    ]
