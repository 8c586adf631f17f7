"""Corpus operators on vectors and whole rows, against brute force.  All rows are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import corpus_pipeline
from auditlake.llm.mixing import mix_sources, source_targets
from auditlake.llm.nearest import nearest_neighbours
from auditlake.llm.sharding import communication_matrix, shuffle_into_shards
from auditlake.llm.top_products import ThresholdLists, top_inner_products

VECTORS = "vec_id long, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, ties, a repeated row and rows that can't take part."""
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(12)], 0) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)] + [rows[5]]
    rows += [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [1.0, None] + [0.0] * 10, 0), (2003, [float("nan")] * 12, 0),
             (2004, [float("inf")] * 12, 0), (None, rows[1][1], 0), (2005, [1.0, 2.0], 0), (2006, [2.0, 1.0], 0)]
    return spark.createDataFrame(rows, VECTORS)


def usable(df, zero):
    rows = {r["vec_id"]: r["embedding"] for r in df.collect()
            if r["vec_id"] is not None and r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    return {i: np.array(v) for i, v in rows.items() if zero or any(v)}


def ranked(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out[r["query_id"]]) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_nearest_neighbours_reach_nine_tenths_of_brute_force(vectors):
    rows = usable(vectors, zero=False)
    found = ranked(nearest_neighbours(vectors, F.col("id") % 5 == 0, block_rows=150))
    hits = total = 0
    for q, vector in rows.items():
        others = [(float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in rows.items() if i != q and len(v) == len(vector)]
        if q % 5 == 0:
            best = sorted(others)[:10]
            assert len(found[q]) == len(best)
            assert all(abs(s - dict((i, d) for d, i in others)[i]) < 1e-12 for i, s in found[q])
            hits += len({i for _, i in best} & {i for i, _ in found[q]})
            total += len(best)
    assert set(found) == {q for q in rows if q % 5 == 0}
    assert hits >= 0.9 * total
    assert [i for i, _ in found[0]] == list(range(1000, 1010))  # copies rank by id
    assert nearest_neighbours(vectors.limit(0), F.col("id") > 0).count() == 0


def test_inner_products_are_exact(vectors):
    rows = {i: np.floor(256 * v).astype(int) for i, v in usable(vectors, zero=True).items()}
    found = ranked(top_inner_products(vectors, F.col("id") % 4 == 0, block_rows=150))
    for q in (q for q in rows if q % 4 == 0):
        want = sorted((-int(v @ rows[q]), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))[:5]
        assert found[q] == [(i, -s) for s, i in want]
    assert top_inner_products(vectors.limit(0), F.col("id") > 0).count() == 0


def test_large_components_give_exact_scores_or_an_error(spark):
    def best(*large):
        rows = [(1, [1.0, 1.0], 0), *[(i, [x, 0.0], 0) for i, x in enumerate(large, 2)]]
        return ranked(top_inner_products(spark.createDataFrame(rows, VECTORS), F.col("id") == 1))[1]

    assert best(2.0 ** 24, 2.0 ** 25, -2.0 ** 40) == [(3, 2 ** 41), (2, 2 ** 40), (4, -2 ** 56)]
    for x in (2.0 ** 50, -1e30):
        with pytest.raises(PythonException, match="doesn't fit a 64-bit integer"):
            best(x)


def test_search_stops_once_no_other_row_can_be_among_the_best():
    rng = np.random.default_rng(6)
    rows = rng.integers(-9, 10, (4000, 8))
    rows[::400] += 1000
    lists = ThresholdLists(rows)
    query = np.arange(1, 9)
    found, scores = lists.search(query, 5)
    assert found.tolist() == np.argsort(-(rows @ query), kind="stable")[:5].tolist()
    assert scores.tolist() == (rows @ query)[found].tolist()
    assert lists.scored < 200


def filled(sizes, weights, cap):
    """Targets by the rule as it reads: cap, share the excess again, repeat."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left, total = sum(sizes.values()) - sum(target.values()), sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > cap * sizes[s] + 1e-9}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: cap * sizes[s] for s in over}
        open_ -= over
    return target


def test_targets_fill_up_to_their_caps(spark):
    rng = random.Random(2)
    for _ in range(5):
        sizes = {s: rng.choice([0, 1, 10, 100, 5000]) for s in ["B", "a", "é", "", None, "z"]}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        assert got == pytest.approx(filled(sizes, (5, 2, 1), 3))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(500)]
    rows += [(1, None, "b", "x"), rows[7], rows[7], (900, "w " * 40000, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size string")
    once, again = mix_sources(docs).collect(), mix_sources(docs.repartition(7)).collect()
    assert Counter((r["doc_id"], r["mix_taken"]) for r in once) == Counter((r["doc_id"], r["mix_taken"]) for r in again)
    assert len(once) == len(rows)
    taken = Counter()
    for r in once:
        assert 0 <= r["mix_taken"] <= 3 * r["mix_size"] and r["mix_size"] == (r["text"] or "").count("w")
        taken[r["source"]] += r["mix_taken"]
    for r in once:
        assert abs(taken[r["source"]] - r["mix_target"]) <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_communication_matrix_is_hypergeometric():
    draws = np.array([communication_matrix([6, 4], [5, 5], seed) for seed in range(4000)])
    assert (draws.sum(axis=2) == [6, 4]).all() and (draws.sum(axis=1) == 5).all()
    want = {1: 5, 2: 50, 3: 100, 4: 50, 5: 5}  # ways to draw 6 of 10 with so many from the first column
    got = Counter(draws[:, 0, 0].tolist())
    assert all(abs(got[k] / 4000 - n / 210) < 0.03 for k, n in want.items())


@pytest.mark.parametrize("block_rows", [1_000_000, 10])
def test_shards_are_exact_and_gapless(spark, block_rows):
    rows = [(i, i % 7, "s") for i in range(1003)] + [(None, None, "s")] * 2 + [(3, 3, "s")]
    df = spark.createDataFrame(rows, "id long, v int, shard string")
    out = shuffle_into_shards(df, ["id"], parts=16, block_rows=block_rows, blocks_per_shard=3).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert Counter((r["id"], r["v"]) for r in out) == Counter((i, v) for i, v, _ in rows)
    assert set(slots) == set(range(40)) and {len(s) for s in slots.values()} <= {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_into_shards(df.limit(0), ["id"]).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "...", "en", "a", 3), (None, "no id here", "en", "b", 10),
            (4, "ring (555) 010-0123 now please", "en", "a", 30), (5, "the same words in here", "en", "a", 22),
            (5, "the same words in here", "en", "a", 22), (6, "the same words in here", "en", "b", 22), (7, "w " * 50000, "en", "b", 1)]
    everything = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for docs, kept in ((everything, [6, 4, 4]), (everything.limit(0), [0, 0, 0])):
        for (_, stage), n in zip(corpus_pipeline.STAGES[:3], kept, strict=True):
            columns = docs.columns
            docs = stage(spark, docs, "")
            assert docs.columns == columns
            assert docs.count() == n
        assert docs.filter(F.col("text").contains("010-0123")).count() == 0
        for _, stage in corpus_pipeline.STAGES[3:]:
            docs = stage(spark, docs, "")
        assert (docs.count() > 0) == (n > 0)
