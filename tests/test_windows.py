"""Bucketed prefix aggregates and positions against brute-force versions on small data.

Inputs include a hot key, equal timestamps, rows exactly at the window edge,
null keys and events in several buckets.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from ordersight.functions.columns import MICROS_PER_DAY
from ordersight.operators import history_windows as W
from ordersight.operators.ordering import global_row_number, prefix_at_probes

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _history_rows(n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = rng.choice([0, 0, 1, 5, 30, 89, 90, 91, 120, 179, 180])
        ts = BASE + dt.timedelta(days=day, hours=rng.choice([0, 0, 6, 12]))
        machine = "M-HOT" if rng.random() < 0.4 else rng.choice(["M-1", "M-2", None])
        rows.append((f"O-{i:04d}", ts, rng.choice(["P-1", "P-2", None]), machine,
                     rng.choice(["E-1", "E-2"]), rng.choice(["morning", "night"]),
                     rng.randint(0, 1), rng.random() < 0.8, rng.uniform(0.5, 2.5),
                     rng.randint(0, 500)))
    return rows


SCHEMA = ("order_id string, planned_start_ts timestamp, product_id string, machine_id string, "
          "operator_id string, shift_type string, is_delayed long, first_pass_pass boolean, "
          "setup_ratio double, delay_minutes long")


def _brute_rates(rows, key_idx, days, default):
    out = {}
    for r in rows:
        keys = [r[i] for i in key_idx]
        if any(k is None for k in keys):
            out[r[0]] = default
            continue
        lo = r[1] - dt.timedelta(days=days)
        hist = [h for h in rows if [h[i] for i in key_idx] == keys and lo <= h[1] < r[1]]
        out[r[0]] = sum(h[6] for h in hist) / len(hist) if len(hist) >= 3 else default
    return out


def test_rolling_rates_equal_brute_force(spark):
    rows = _history_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["order_id"]: r for r in W.rolling_delay_rates(df).collect()}
    for col, idx, days, default in [("product_rate", [2], 90, 0.343),
                                    ("machine_rate", [3], 90, 0.347),
                                    ("product_machine_rate", [2, 3], 90, 0.342),
                                    ("shift_rate", [5], 30, 0.358)]:
        want = _brute_rates(rows, idx, days, default)
        for oid, value in want.items():
            assert abs(got[oid][col] - value) < 1e-12, (col, oid)


def test_rates_ignore_later_rows(spark):
    rows = _history_rows()
    early = [r for r in rows if r[1] < BASE + dt.timedelta(days=91)]
    full = {r["order_id"]: r for r in
            W.rolling_delay_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    part = W.rolling_delay_rates(spark.createDataFrame(early, SCHEMA)).collect()
    for r in part:
        assert r.asDict() == full[r["order_id"]].asDict()


def test_expanding_mean_equals_brute_force(spark):
    rows = _history_rows()
    got = {r["order_id"]: r["machine_avg_delay"] for r in
           W.expanding_machine_delay(spark.createDataFrame(rows, SCHEMA)).collect()}
    for r in rows:
        if r[3] is None:
            assert got[r[0]] is None
            continue
        prev = [h[9] for h in rows if h[3] == r[3] and (h[1], h[0]) < (r[1], r[0])]
        want = sum(prev) / len(prev) if prev else None
        assert (got[r[0]] is None and want is None) or abs(got[r[0]] - want) < 1e-9


def test_prefix_at_probes_matches_brute_force_across_bucket_widths(spark):
    rng = random.Random(3)
    events = [("k" if rng.random() < 0.5 else rng.choice(["a", "b"]), rng.randint(0, 50),
               rng.randint(1, 9)) for _ in range(200)]
    probes = [(rng.choice(["k", "a", "b", "c"]), rng.randint(-5, 60), i) for i in range(80)]
    ev = spark.createDataFrame(events, "key string, x long, v long")
    pr = spark.createDataFrame(probes, "key string, x long, pid long")
    for width in (1, 7, 1000):
        for events_first in (False, True):
            res = prefix_at_probes(ev, pr, ["key"], ["x"], [("s", "v", "sum"), ("m", "v", "max")],
                                   events_first, width)
            got = {r["pid"]: (r["s"], r["m"]) for r in res.collect()}
            for key, x, pid in probes:
                hit = [v for k, ex, v in events if k == key and (ex <= x if events_first else ex < x)]
                assert got[pid] == (sum(hit), max(hit) if hit else None)


def test_events_as_their_own_probes_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(-9, 40)]), rng.choice([None, 1, 5]), i)
            for i in range(200)]
    ev = spark.createDataFrame(rows, "key string, x long, v long, id long")
    for width in (1, 7, 1000):
        for same_x in (False, True):
            got = {r["id"]: (r["s"], r["m"]) for r in prefix_at_probes(
                ev, None, ["key"], ["x"], [("s", "v", "sum"), ("m", "v", "max")], same_x, width).collect()}
            assert len(got) == len(rows)
            for key, x, _, i in rows:
                if x is not None:
                    hit = [v for k, ex, v, _ in rows if k == key and v is not None
                           and (ex is None or ex < x or same_x and ex == x)]
                    assert got[i] == (sum(hit), max(hit, default=None))


def test_rates_of_odd_rows(spark):
    """Missing ids and keys give the defaults, missing flags count as on time, repeats of an id share their counts."""
    def row(order, day, product, delayed):
        return order, BASE + dt.timedelta(days=day), product, None, None, None, delayed, None, None, None
    rows = [row("O-1", 0, "P", 1), row("O-2", 0, "P", None), row("O-3", 1, "P", 1), row("O-4", 2, "P", 0),
            row(None, 3, "P", 0), row("O-5", 3, None, 1), row("O-6", 90, "P", 0), row("O-6", 91, "P", 0)]
    got = W.rolling_delay_rates(spark.createDataFrame(rows, SCHEMA)).collect()
    rates = sorted((r["order_id"] or "", r["product_rate"]) for r in got)
    both = (2 + 1) / (5 + 4)  # day 90 sees days 0 to 3, day 91 sees days 1 to 90
    assert rates == [("", 0.343), ("O-1", 0.343), ("O-2", 0.343), ("O-3", 0.343), ("O-4", pytest.approx(2 / 3)),
                     ("O-5", 0.343), ("O-6", pytest.approx(both)), ("O-6", pytest.approx(both))]
    assert {r["machine_rate"] for r in got} == {0.347} and {r["shift_rate"] for r in got} == {0.358}
    assert W.rolling_delay_rates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_global_row_number_equals_single_sort(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 30), f"id{i}") for i in range(150)]
    df = spark.createDataFrame(rows, "t long, id string").withColumn("_b", F.floor(F.col("t") / 4))
    got = {r["id"]: r["rank"] for r in global_row_number(df, ["_b"], [F.col("t"), F.col("id")])
           .collect()}
    for pos, (_, rid) in enumerate(sorted(rows), start=1):
        assert got[rid] == pos


def test_split_sizes_round_half_even(spark):
    rows = [(f"O-{i}", BASE + dt.timedelta(hours=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "order_id string, planned_start_ts timestamp")
    counts = {r["split"]: r["count"] for r in W.temporal_split(df).groupBy("split").count()
              .collect()}
    # 0.71 * 50 = 35.5 rounds to 36 (even), 0.18 * 50 = 9
    assert counts == {"train": 36, "validation": 9, "test": 5}


def test_exact_percentiles_equal_numpy(spark):
    import numpy as np
    from ordersight.operators.ordering import exact_percentiles
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b"]), rng.choice([rng.random(), 1.0, 2.0, None])) for _ in range(800)]
    rows += [("c", 4.0), ("d", None), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    for buckets in (64, 3):
        got = {(r["g"], r["q"]): (r["percentile"], r["n"]) for r in
               exact_percentiles(df, ["g"], "v", qs, buckets=buckets).collect()}
        assert {g for g, _ in got} == {"a", "b", "c", None}
        for g in ("a", "b", "c", None):
            vals = sorted(v for k, v in rows if k == g and v is not None)
            for q in qs:
                assert got[(g, q)][0] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
                assert got[(g, q)][1] == len(vals)
    assert exact_percentiles(df.filter("v < 0"), [], "v", qs).count() == 0
    overall = {r["q"]: r["percentile"] for r in exact_percentiles(df, [], "v", qs).collect()}
    assert overall == pytest.approx({q: float(np.quantile([v for _, v in rows if v is not None], q)) for q in qs})
