"""Prefix trie, whitening and top-k search against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfwise.llm import prefix_trie, topk, whitening
from shelfwise.llm.vectors import is_finite_vector, on_grid

CONVERSATIONS = "conv_id long, turns array<struct<role string, text string>>, node string"


def plain_trie(conversations: list[tuple]) -> dict:
    """Per sequence of first turns its conversations; then the totals from the bottom up."""
    members: dict[tuple, list] = {}
    for conv_id, turns, _ in conversations:
        turns = [(r or "", t or "") for r, t in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if n and n[:-1] == node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
        first = lambda ids: min((i for i in ids if i is not None), default=None)
        out[first(members[node]), len(node)] = (first(members[node[:-1]]) if node else None, len(members[node]),
                                                len(below), leaves[node], saved[node])
    return out


@pytest.mark.parametrize("few", [0, 1000])
def test_trie_equals_grouping_by_every_beginning(spark, monkeypatch, few):
    """Made-up chats: shared and empty beginnings, copies, and one of very many turns."""
    monkeypatch.setattr(prefix_trie, "FEW_CONVERSATIONS", few)
    choose = random.Random(3)
    turns = [("user", "hé"), ("assistant", "x" * 5000), (None, None), ("", ""), ("user", "a\x00b")]
    rows = [(i, [turns[choose.choice([0, 0, 1, 2, 4])] for _ in range(choose.randint(0, 4))], "extra") for i in range(40)]
    rows += [(100, None, None), (101, rows[5][1], None), (102, [turns[0]] * (300 if few else 7), None)]
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS))
    found = nodes.collect()
    want = plain_trie(rows)
    assert len(found) == len(want)
    assert {(r.first_id, r.depth): (r.parent_first_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars)
            for r in found} == want
    ids = {}
    for r in ends.collect():
        ids.setdefault(bytes(r.node), []).append(r.id)
    assert sum(map(len, ids.values())) == len(rows)
    digests = {bytes(r.node): r.digest for r in prefix_trie.id_list_digests(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, sorted(i))).encode()).hexdigest() for n, i in ids.items()}


def test_empty_trie(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], CONVERSATIONS))
    assert nodes.count() == ends.count() == prefix_trie.id_list_digests(ends).count() == 0


def test_rank_one_updates_keep_the_spectrum_exact():
    """Equal and zero eigenvalues, repeated and axis-parallel directions included."""
    random_vectors = np.random.default_rng(1)
    rows = random_vectors.normal(size=(60, 9)) * [5, 5, 1, 1, 0.1, 1e-4, 0, 2, 2] + 1000
    rows[10:20] = rows[0]
    rows[20:25] = 1000 + 3 * np.eye(9)[:5]
    spectrum = whitening.Spectrum.empty(9)
    half = whitening.Spectrum.empty(9)
    for row in rows[:35]:
        spectrum = spectrum.with_mean(1, row)
    for row in rows[35:]:
        half = half.with_mean(1, row)
    spectrum = spectrum.combined(half)
    centred = rows - rows.mean(axis=0)
    assert spectrum.n == 60 and np.allclose(spectrum.mean, rows.mean(axis=0), atol=1e-9)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(9), atol=1e-12)
    rebuilt = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert np.allclose(rebuilt, centred.T @ centred, atol=1e-8)


def test_whitening_on_few_odd_rows(spark):
    """Nulls, NaN, other lengths and repeated rows play no part; a constant dimension gives
    no component."""
    choose = np.random.default_rng(2)
    good = [[int(a), int(b), int(a + b), 7] for a, b in choose.integers(-50, 50, (40, 2))]
    rows = [(i, v) for i, v in enumerate(good * 2)] + [(90, None), (91, []), (92, [1, 2]), (93, [1, None, 2, 3])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4)
    model = whitening.fit_whitening(df)
    distinct = np.unique(np.array(good), axis=0)
    assert model.n == len(distinct) and len(model.variances) == 2
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[:1:-1])
    assert whitening.identity_error(df, model) < 1e-12
    white = whitening.usable_vectors(df, "vector").select(whitening.whiten(model, "vector")).collect()
    assert len(white) == 80 and all(len(r[0]) == 2 for r in white)
    assert whitening.fit_whitening(df.where("vec_id > 100")) is None
    one = whitening.fit_whitening(df.where("vec_id = 0"))
    assert one.n == 1 and len(one.variances) == 0


def plain_top(queries: list[tuple], vectors: list[tuple], k: int) -> dict:
    out = {}
    for q, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q)
        out |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize(("rows", "sizes"), [(400, {"shard_rows": 50, "min_shards": 2, "block_rows": 20}), (400, {}), (4, {})])
def test_top_k_equals_scoring_every_vector(spark, rows, sizes):
    """Small weights give many ties; zero vectors and copies of one vector are among them."""
    choose = random.Random(5)
    vectors = [(i, [choose.choice([-2, -1, 0, 0, 0, 1, 3]) for _ in range(6)]) for i in range(rows)]
    vectors[1::4] = [(i, [0] * 6) for i, _ in vectors[1::4]]
    vectors[2::4] = [(i, [1, 2, 0, 0, 0, -1]) for i, _ in vectors[2::4]]
    odd = [(None, [1] * 6), (900, None), (901, [1, None])]
    df = spark.createDataFrame(vectors + vectors[:3] + odd, "vec_id long, vector array<long>")
    queries = [v for v in vectors if v[0] % 20 < 4]
    found = topk.top_k(df.where("vec_id % 20 < 4"), df, 5, **sizes).collect()
    assert {(r.query_id, r.rank): (r.id, r.score) for r in found} == plain_top(queries, vectors, 5)
    assert len(found) == min(5, rows - 1) * len(queries)


@pytest.mark.parametrize(("weight", "filled"), [(60, 1.0), (60, 0.05), (1 << 20, 0.3), (1 << 28, 0.3)])
def test_many_queries_at_once_equal_scoring_every_vector(monkeypatch, weight, filled):
    """Dense and sparse vectors, weights too large for short floats, and given floors."""
    monkeypatch.setattr(topk, "BATCH_SCORES", 7000)
    choose = np.random.default_rng(6)
    matrix = choose.integers(-weight, weight, (900, 30)) * (choose.random((900, 30)) < filled)
    matrix[5:60] = matrix[4]
    ids = choose.permutation(900)
    scores = matrix[:40] @ matrix.T
    scores[np.arange(40), np.arange(40)] = -1 << 62
    want = [sorted(zip(-row, ids, strict=True))[:10] for row in scores]
    for floors in (np.full(40, -np.inf), np.array([-row[9][0] for row in want], float)):
        places, found, found_scores = topk.ShardIndex(ids, matrix).search(ids[:40], matrix[:40], 10, floors)
        for place, row in enumerate(want):
            at = places == place
            assert list(zip(-found_scores[at], found[at], strict=True)) == row


def test_top_k_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(empty, empty).count() == 0


def test_grid_and_finite_vectors(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([1.0, None],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(is_finite_vector("v")).collect()] == [True, False, False, False, False, True]
    assert [r[0] for r in df.where(is_finite_vector("v")).select(on_grid("v", offset=10)).collect()] == [[42, 9], []]
