"""The trained operators: quality scores, document scoring and vector search."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import lm_scoring, recurrent
from strata.llm.boosting import fit
from strata.llm.quality import score_quality
from strata.llm.vector_search import nearest_vectors


def test_trees_learn_an_interaction_and_score_unseen_rows():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert np.all(fit(rows[:5], np.ones(5)).score(rows) == fit(rows[:5], np.ones(5)).score(rows)[0])


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    words = lambda n: [rng.choice(["river", "stone", "walks", "Home", "quiet"]) for _ in range(n)]
    good = [" ".join(words(40)) + "." for _ in range(150)]
    bad = ["!!! ".join(w.upper() for w in words(40)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + [None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(3, None), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs.withColumn("score", F.lit("old")), labels).collect()}
    assert all((found[i] > 0.5) == (i < 150) for i in range(300)) and found[300] == found[301]
    assert len({r.score for r in score_quality(docs, labels.limit(0)).collect()}) == 1
    assert score_quality(docs.limit(0), labels).collect() == []


def test_network_gradients_and_carried_state():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, recurrent.SYMBOLS, n).astype(np.int32) for n in (5, 9, 3, 1, 70)]
    weights = recurrent.initial(np.ones(recurrent.SYMBOLS)) + rng.standard_normal(recurrent.SIZE).astype(np.float32) * 0.3

    class Recorded(recurrent.Network):
        def _step(self, slopes, rate):
            self.slopes = slopes.copy()

    network = Recorded(weights)
    network.train(texts, width=3, steps=200)
    score = lambda w: -recurrent.Network(w).score(texts).sum() / sum(map(len, texts))
    for i in np.argsort(-np.abs(network.slopes))[:12]:
        nudge = np.zeros_like(weights)
        nudge[i] = 0.01
        assert network.slopes[i] == pytest.approx((score(weights + nudge) - score(weights - nudge)) / 0.02, abs=1e-3)
    assert recurrent.Network(weights).score(texts, 2, 3) == pytest.approx(recurrent.Network(weights).score(texts, 5, 100), rel=1e-5)


def test_scores_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SENT", 30)
    rng = random.Random(4)
    languages = [[f"{c}{i}{e}" for i in range(60)] for c, e in (("a", "xx"), ("b", "yy"))]
    texts = [" ".join(rng.choices(languages[i % 2], k=rng.choice([5, 80, 300]))) for i in range(240)] + [None, "", "New Words", "A1XX\ta1xx"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = rows.where("doc_id < 200")
    counts = Counter(w for t in texts[:200] for w in [*t.lower().split(), None])
    total = sum(counts.values())
    found = lm_scoring.score_texts(rows, training).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in found if 200 <= r.doc_id < 240]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert lm_scoring.score_texts(rows.limit(0), training).collect() == []
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    clashing = rows.limit(3).selectExpr("*", *(f"'old' AS {c}" for c in results))
    untrained = lm_scoring.score_texts(clashing, training.limit(0))
    assert untrained.columns == ["doc_id", *results] and all(r.train_tokens == 0 for r in untrained.collect())
    assert untrained.count() == 3


def test_vector_search_recall_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[20].tolist()) for i in range(40)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [math.nan] * 16), (2060, [None] * 16), (None, vectors[1].tolist()), (20, vectors[20].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query, vector in rows:
        if query % 20 == 0:
            nearest = sorted((float(np.linalg.norm(np.subtract(v, vector))), i) for i, v in rows if i != query)[:10]
            hits += len({i for _, i in nearest} & {i for i, _ in by_query[query]})
            assert len(by_query[query]) == 10
    assert set(by_query) == {i for i, _ in rows if i % 20 == 0} and hits >= 0.95 * 10 * len(by_query)
    assert [i for i, _ in by_query[20]] == list(range(1000, 1010)) and by_query[20][0][1] == 0
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert nearest_vectors(table.where("vec_id in (0, 3)"), F.col("vec_id") == 0).collect()[0].vec_id == 3


def test_almost_equal_vectors_are_linked_to_their_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal(64) + 1e-5 * rng.standard_normal((3000, 64))
    near = nearest_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), F.col("vec_id") % 30 == 0
    )
    found = {(r.query_id, r.vec_id) for r in near.collect()}
    exact = ((vectors[::30, None] - vectors) ** 2).sum(axis=2).argsort(axis=1)[:, 1:11]
    assert sum((30 * i, j) in found for i, row in enumerate(exact.tolist()) for j in row) > 950


def test_searches_widen_until_they_find_the_nearest(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 30 == 0, width=12).collect()}
    exact = ((vectors[::30, None] - vectors) ** 2).sum(axis=2).argsort(axis=1)[:, 1:11]
    assert sum((30 * i, j) in found for i, row in enumerate(exact.tolist()) for j in row) >= 930


@pytest.mark.parametrize("width", [20, 400])
def test_the_smallest_ids_win_at_equal_distance(spark, width):
    steps = np.concatenate([np.zeros((1, 16)), np.eye(16), -np.eye(16)])
    table = spark.createDataFrame([(i, (2 + v).tolist()) for i, v in enumerate(steps)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0, width=width).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))
