"""Scoring, recommendations and ranking metrics against a NumPy brute force.

The brute force rebuilds every entity's vector and bias from the sparse feature
cells and the stored model parameters, scores every (user, movie) pair, and
counts ranks directly: the rank of a movie is the number of movies scoring at
least as high, minus itself.
"""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.plans import batch
from cinerank.plans.workload import Workload

K_PRECISION = 5
K_RECOMMEND = 10


def _brute_force(spark, base):
    w = Workload(spark, base)
    vocab = w.vocabulary.toPandas()
    model = w.model.toPandas()
    cells = w.matrices.toPandas()
    index = w.index.toPandas()
    inter = w.interactions.toPandas()
    params = vocab.merge(model, on=["side", "feature"])
    dim = len(params["embedding"].iloc[0]) if len(params) else 50
    out = {}
    for side, kind in (("user", "user"), ("item", "movie")):
        ids = index[index["kind"] == kind].sort_values("idx")
        n = len(ids)
        emb = np.zeros((n, dim))
        bias = np.zeros(n)
        prm = params[params["side"] == side].set_index("feature_idx")
        for r in cells[cells["side"] == side].itertuples(index=False):
            if r.feature_idx in prm.index:
                x = float(np.float32(r.value))
                emb[r.row_idx] += x * np.asarray(prm.loc[r.feature_idx, "embedding"], dtype=float)
                bias[r.row_idx] += x * float(prm.loc[r.feature_idx, "bias"])
        out[side] = (ids["id"].to_numpy(dtype=object), emb, bias)
    u_ids, p, bu = out["user"]
    m_ids, q, bi = out["item"]
    scores = np.round(p @ q.T + bu[:, None] + bi[None, :], 6)
    seen = inter.groupby("user_idx")["item_idx"].agg(lambda s: sorted(set(s))).to_dict()
    return u_ids, m_ids, scores, seen


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, spark, tiny, odd):
    base = tiny if request.param == "tiny" else odd
    return base, _brute_force(spark, base)


def test_representations_match(spark, case):
    base, (u_ids, m_ids, scores, _) = case
    reps = batch.representations(spark, base).toPandas()
    users = reps[reps["side"] == "user"].sort_values("idx")
    items = reps[reps["side"] == "item"].sort_values("idx")
    assert list(users["id"]) == list(u_ids)
    assert list(items["id"]) == list(m_ids)
    p = np.vstack(users["embedding"].to_numpy()) if len(users) else np.zeros((0, 50))
    q = np.vstack(items["embedding"].to_numpy()) if len(items) else np.zeros((0, 50))
    got = p @ q.T + users["bias"].to_numpy()[:, None] + items["bias"].to_numpy()[None, :]
    assert np.allclose(np.round(got, 6), scores, atol=2e-6)


def test_recommend_top_k_matches(spark, case):
    base, (u_ids, m_ids, scores, seen) = case
    got = batch.recommend_top_k(spark, base, K_RECOMMEND).toPandas()
    want = []
    for u, uid in enumerate(u_ids):
        rated = set(seen.get(u, []))
        cands = [(-scores[u, j], m_ids[j], j) for j in range(len(m_ids)) if j not in rated]
        for pos, (neg, mid, j) in enumerate(sorted(cands)[:K_RECOMMEND], start=1):
            want.append((uid, pos, mid))
    got_rows = sorted(zip(got["user_id"], got["position"], got["movie_id"]))
    assert got_rows == sorted(want)


def _metrics(u_ids, scores, seen, k):
    precisions, aucs = [], []
    n_items = scores.shape[1]
    for u in range(len(u_ids)):
        pos = seen.get(u, [])
        if not pos:
            continue
        row = scores[u]
        ranks = np.array([int((row >= row[j]).sum()) - 1 for j in pos])
        precisions.append((ranks < k).sum() / k)
        neg = n_items - len(pos)
        if neg > 0:
            p = len(pos)
            aucs.append(min(1.0, max(0.0, 1.0 - (ranks.sum() - p * (p - 1) / 2.0) / (p * neg))))
    return precisions, aucs


def test_precision_and_auc_match(spark, case):
    base, (u_ids, _, scores, seen) = case
    precisions, aucs = _metrics(u_ids, scores, seen, K_PRECISION)
    p = batch.precision_at_k(spark, base, K_PRECISION).collect()[0]
    a = batch.auc(spark, base).collect()[0]
    assert p["users"] == len(precisions)
    assert a["users"] == len(aucs)
    if precisions:
        assert p["precision_at_k"] == pytest.approx(float(np.mean(precisions)), abs=1e-9)
    if aucs:
        assert a["auc"] == pytest.approx(float(np.mean(aucs)), abs=1e-9)


def test_rank_items_covers_every_pair(spark, tiny):
    u_ids, m_ids, scores, _ = _brute_force(spark, tiny)
    got = batch.rank_items(spark, tiny).toPandas()
    assert len(got) == len(u_ids) * len(m_ids)
    pos_u = {v: i for i, v in enumerate(u_ids)}
    pos_m = {v: i for i, v in enumerate(m_ids)}
    sample = got.sample(n=min(500, len(got)), random_state=0)
    for r in sample.itertuples(index=False):
        u, j = pos_u[r.user_id], pos_m[r.movie_id]
        assert r.score == pytest.approx(scores[u, j], abs=2e-6)
        assert r.rank == int((scores[u] >= scores[u, j]).sum()) - 1


def test_top_feature_weights_order(spark, tiny):
    got = batch.top_feature_weights(spark, tiny, 15).toPandas()
    for side, part in got.groupby("side"):
        part = part.sort_values("position")
        assert list(part["position"]) == list(range(1, len(part) + 1))
        keys = list(zip(-part["weight"].abs(), part["feature"]))
        assert keys == sorted(keys)
        assert len(part) <= 15
