"""DataFrame operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fitrelay.operators.asof import AsofValue, asof_for_single_targets, asof_latest_before
from fitrelay.operators.latest import latest_per_key
from fitrelay.operators.listagg import distinct_list_agg
from fitrelay.operators.positions import add_positions


def _history(rng: random.Random, n: int):
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        key = rng.choice([1, 1, 1, 2, 3, 4])  # key 1 is hot
        # A coarse grid forces equal instants and several visits on one day.
        t = base + dt.timedelta(days=rng.randint(0, 6), hours=rng.choice([0, 9, 9, 23]))
        v = rng.choice([None, "0000-00-00", f"v{i}", f"v{i}"])
        rows.append((i, key, t, v))
    return rows


def _present(v):
    return v is not None and v != "0000-00-00"


def _brute(history, key, t):
    best = None
    for i, k, ht, v in history:
        if k == key and ht < t and _present(v):
            if best is None or (ht, i) > (best[0], best[1]):
                best = (ht, i, v)
    return best


def test_asof_latest_before_matches_brute_force(spark):
    rng = random.Random(11)
    history = _history(rng, 300)
    schema = "id long, k long, t timestamp_ntz, v string"
    hist = spark.createDataFrame(history, schema)
    base = dt.datetime(2020, 1, 1)
    targets = [(k, base + dt.timedelta(days=d, hours=h))
               for k in (1, 2, 3, 4, 5) for d in range(-1, 8) for h in (0, 9, 12)]
    tgt = spark.createDataFrame(targets, "k long, target_time timestamp_ntz")
    value = AsofValue("v", F.col("v"), F.col("v").isNotNull() & (F.col("v") != "0000-00-00"))
    got = asof_latest_before(hist, tgt, "k", "t", "id", [value]).collect()
    assert len(got) == len(set(targets))
    for r in got:
        expected = _brute(history, r.k, r.target_time)
        actual = None if r.v is None else (r.v.t, r.v.id, r.v.v)
        assert actual == expected, (r.k, r.target_time)


def test_asof_single_targets_matches_brute_force(spark):
    rng = random.Random(5)
    history = _history(rng, 200)
    hist = spark.createDataFrame(history, "id long, k long, t timestamp_ntz, v string")
    base = dt.datetime(2020, 1, 1)
    targets = [(k, base + dt.timedelta(days=3, hours=9)) for k in (1, 2, 3, 4, 5)]
    tgt = spark.createDataFrame(targets, "k long, target_time timestamp_ntz")
    value = AsofValue("v", F.col("v"), F.col("v").isNotNull() & (F.col("v") != "0000-00-00"))
    got = {r.k: r.v for r in asof_for_single_targets(hist, tgt, "k", "t", "id", [value]).collect()}
    for k, t in targets:
        expected = _brute(history, k, t)
        actual = got.get(k)
        assert (None if actual is None else (actual.t, actual.id, actual.v)) == expected


def test_latest_per_key_breaks_ties_by_id(spark):
    t = dt.datetime(2024, 1, 1, 9)
    df = spark.createDataFrame(
        [(1, 10, t, "a"), (1, 11, t, "b"), (1, 9, t - dt.timedelta(days=1), "c"),
         (2, 5, None, "d"), (2, 4, t, "e")],
        "k long, id long, t timestamp_ntz, p string")
    out = {r.k: (r.id, r.p) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert out == {1: (11, "b"), 2: (4, "e")}


def test_distinct_list_agg_collation(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "A"), (1, "a"), (1, "à"), (1, "Z"), (1, None), (1, "b "),
         (2, None), (None, "x"), (None, "X"), (3, " lead"), (3, "lead")],
        "g long, label string")
    out = {r.g: r.labels for r in distinct_list_agg(df, ["g"], "label", "labels").collect()}
    assert out == {1: "A, b, Z", 2: None, None: "X", 3: " lead, lead"}


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["rossi", "bianchi", "verdi", "Rossi"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, name string").repartition(9)
    out = add_positions(df, [F.col("name"), F.col("id")]).collect()
    got = sorted((r.position, r.name, r.id) for r in out)
    expected = [(p + 1, n, i) for p, (n, i) in enumerate(sorted((n, i) for i, n in rows))]
    assert got == expected


def test_asof_plans_agree_on_random_shapes(spark):
    # Many small random histories with one target per key: both plans and
    # the brute-force search must give the same answer.
    for seed in range(3):
        rng = random.Random(100 + seed)
        history = _history(rng, rng.randint(20, 120))
        hist = spark.createDataFrame(history, "id long, k long, t timestamp_ntz, v string")
        base = dt.datetime(2020, 1, 1)
        targets = [(k, base + dt.timedelta(days=rng.randint(0, 7), hours=rng.choice([0, 9, 23])))
                   for k in (1, 2, 3, 4)]
        tgt = spark.createDataFrame(targets, "k long, target_time timestamp_ntz")
        value = AsofValue("v", F.col("v"), F.col("v").isNotNull() & (F.col("v") != "0000-00-00"))
        single = {r.k: r.v for r in
                  asof_for_single_targets(hist, tgt, "k", "t", "id", [value]).collect()}
        broadcast = {r.k: r.v for r in asof_for_single_targets(
            hist, tgt, "k", "t", "id", [value], broadcast_targets=True).collect()}
        general = {r.k: r.v for r in asof_latest_before(hist, tgt, "k", "t", "id", [value]).collect()}
        for k, t in targets:
            expected = _brute(history, k, t)
            for got in (single.get(k), broadcast.get(k), general.get(k)):
                assert (None if got is None else (got.t, got.id, got.v)) == expected
