"""Operators against brute-force versions on small made-up data with a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake.operators import graph
from auditlake.operators.asof import daily_counts, expand_days, state_intervals
from auditlake.operators.graph import connected_components
from auditlake.operators.sequence import ordered_neighbours
from auditlake.operators.skew import lookup


def _events(spark):
    """Made-up events: entity 1 is hot (most rows, spread over many days); ties in time included."""
    rnd = random.Random(5)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(600):
        entity = 1 if i % 3 else rnd.randint(2, 9)
        ts = start + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append((entity, i, ts, rnd.choice(["a", "b", None, "c"])))
    return spark.createDataFrame(rows, "entity long, jid long, ts timestamp_ntz, v string")


def test_ordered_neighbours_equal_plain_window(spark):
    ev = _events(spark)
    got = ordered_neighbours(ev, ["entity"], ["ts", "jid"], F.to_date("ts"), ["v", "jid"])
    w = Window.partitionBy("entity").orderBy("ts", "jid")
    want = ev.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("jid").over(w).alias("prev_jid"),
                     F.lead("v").over(w).alias("next_v"), F.lead("jid").over(w).alias("next_jid"),
                     F.row_number().over(w).cast("long").alias("seq"))
    cols = ["entity", "jid", "prev_v", "prev_jid", "next_v", "next_jid", "seq"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()),
                                                                           key=str)


def test_state_intervals_equal_brute_force(spark):
    ev = _events(spark)
    base = spark.createDataFrame([(e, dt.datetime(2024, 1, 1, 0, 0) + dt.timedelta(days=e), f"init{e}")
                                  for e in range(1, 10)], "id long, created_on timestamp_ntz, s string")
    changes = ev.select(F.col("entity").alias("id"), F.lit("s").alias("attr"), F.col("jid").alias("journal_id"),
                        F.col("v").alias("value"), F.col("ts").alias("created_on"))
    first, last = dt.date(2024, 1, 3), dt.date(2024, 2, 5)
    got = expand_days(state_intervals(base, changes, ["s"], first, last)).select("id", "date", "s")
    # Brute force: every (entity, day) and the visible change with the highest id (greatest value).
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    grid = base.crossJoin(days).filter(F.col("created_on") <= F.col("date").cast("timestamp_ntz"))
    vis = grid.join(changes.withColumnRenamed("created_on", "ts").drop("attr"), "id", "left")
    visible = F.col("ts") <= F.col("date").cast("timestamp_ntz")
    pick = vis.groupBy("id", "date", "s").agg(F.max(F.when(visible, F.struct("journal_id", "value"))).alias("m"))
    want = pick.select("id", "date", F.when(F.col("m").isNull(), F.col("s")).otherwise(F.col("m.value")).alias("s"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_daily_counts_equal_expansion(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        a = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((i, a, a + dt.timedelta(days=rnd.randint(-2, 30)), rnd.choice(["x", "y", None])))
    iv = spark.createDataFrame(rows, "id long, valid_from date, valid_to date, g string")
    got = daily_counts(iv, ["g"], "n")
    want = expand_days(iv.select("id", "valid_from", "valid_to", "g")).groupBy("date", "g").agg(
        F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.select("date", "g", "n").collect()), key=str) == \
        sorted(map(tuple, want.select("date", "g", "n").collect()), key=str)


def test_connected_components_on_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, j) for j in range(200, 260)]
    edges = spark.createDataFrame(chain + star + [(5, 5)], "src long, dst long")
    got = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(edges).collect()}
    assert all(got[v] == (100, 41) for v in range(100, 141))
    assert got[7] == (7, 61) and got[259] == (7, 61)
    assert 5 not in got


@pytest.mark.parametrize("order", ["shuffled", "bit-reversed"])
def test_long_paths_take_few_rounds(spark, monkeypatch, order):
    path = list(range(1024))
    if order == "shuffled":
        random.Random(1).shuffle(path)
    else:
        path.sort(key=lambda i: f"{i:010b}"[::-1])
    written = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: written.append(1) or cut(df))
    pairs = [(a, b) if i % 2 else (b, a) for i, (a, b) in enumerate(zip(path, path[1:]))]
    found = connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {(r["component"], r["size"]) for r in found} == {(0, 1024)} and len(found) == 1024
    assert len(written) / 4 <= 25


def test_components_equal_plain_ones(spark):
    rnd = random.Random(2)
    pairs = [(rnd.randint(0, 700), rnd.randint(0, 700)) for _ in range(420)] + [(900, i) for i in range(1000, 4000)]
    root = {v: v for p in pairs for v in p}
    for _ in range(len(root)):
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    alone = {v for v in root if all(a == b for a, b in pairs if v in (a, b))}
    found = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(
        spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert found == {v: (r, list(root.values()).count(r)) for v, r in root.items() if v not in alone}


def test_lookup_equals_a_left_join(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 2 else str(i)) for i in range(5000)] + [(-1, None)], "i long, k string")
    table = rows.filter("i % 3 > 0").groupBy("k").agg(F.count("i").alias("n"), F.min("i").alias("least"))
    got, want = lookup(rows, table, "k", "n"), rows.join(table, "k", "left")
    assert got.columns == want.columns and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
